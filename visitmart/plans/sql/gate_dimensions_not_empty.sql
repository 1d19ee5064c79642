-- uses: states_dimension, temperature_dimension
SELECT 'us_states' AS dataset, count(*) AS row_count, count(*) - count(state_code) AS null_code_rows,
    count(*) > 0 AS passed
FROM states_dimension
UNION ALL
SELECT 'temperature_us_states', count(*), count(*) - count(state_code), count(*) > 0
FROM temperature_dimension
