-- uses: visits, states_dimension
WITH runs(run_no, temperature_year) AS (VALUES (1, 2012), (2, 1700)),
built AS (
    SELECT run_no, 'us_states' AS dataset, (SELECT count(*) FROM states_dimension) AS row_count FROM runs
    UNION ALL
    SELECT run_no, 'immigration_data', (SELECT count(*) FROM visits) FROM runs
    UNION ALL
    SELECT run_no, 'temperature_us_states', (
        SELECT count(*) FROM state_temperatures LEFT JOIN states_dimension ON state_name = state
        WHERE country = 'United States' AND year(dt) = temperature_year)
    FROM runs
), gated AS (
    SELECT *, row_count > 0 AS passed, min(row_count) OVER (PARTITION BY run_no) > 0 AS published FROM built
)
SELECT *,
    coalesce(arg_max(row_count, run_no) FILTER (published) OVER (PARTITION BY dataset ORDER BY run_no), 0)
        AS visible_rows
FROM gated
