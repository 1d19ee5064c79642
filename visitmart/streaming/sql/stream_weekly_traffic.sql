-- uses: eligible_records, state_populations
WITH weeks AS (
    SELECT state, DATE '1960-01-01' + (arrdate - unnest(range(7)))::INT AS week_start
    FROM (SELECT DISTINCT cicid, state, arrdate FROM eligible_records)
)
SELECT state, week_start, count(*) AS records, 1000 * count(*) / nullif(population, 0) AS records_per_1000
FROM weeks JOIN state_populations USING (state)
GROUP BY state, week_start, population
