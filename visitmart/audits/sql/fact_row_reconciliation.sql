-- uses: state_populations
WITH classed AS (
    SELECT source_file,
        CASE
            WHEN i94mode IS DISTINCT FROM 1 THEN 'not_air'
            WHEN i94addr IS NULL THEN 'no_state'
            WHEN i94addr NOT IN (SELECT state FROM state_populations) THEN 'unknown_state'
            WHEN row_number() OVER same_visit = 1 THEN 'loaded'
            ELSE 'duplicate'
        END AS fate
    FROM arrival_records
    WINDOW same_visit AS (
        PARTITION BY i94mode, i94yr, i94mon, i94addr, arrdate, depdate, i94bir, i94visa, gender ORDER BY source_file)
)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (fate = 'not_air') AS not_air,
    count(*) FILTER (fate = 'no_state') AS no_state, count(*) FILTER (fate = 'unknown_state') AS unknown_state,
    count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'loaded') AS loaded
FROM classed
GROUP BY source_file
