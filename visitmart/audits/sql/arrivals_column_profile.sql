WITH cells AS (
    SELECT source_file,
        unnest(['i94yr', 'i94mon', 'i94mode', 'arrdate', 'depdate', 'i94bir', 'i94visa']) AS column_name,
        unnest([i94yr, i94mon, i94mode, arrdate, depdate, i94bir, i94visa]) AS number, NULL AS code
    FROM arrival_records
    UNION ALL
    SELECT source_file, unnest(['i94addr', 'gender']), NULL, unnest([i94addr, gender]) FROM arrival_records
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(number) - count(code) AS null_rows,
    count(DISTINCT number) + count(DISTINCT code) AS distinct_values, min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY ALL
