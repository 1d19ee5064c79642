-- uses: states_dimension, temperature_dimension, visits
SELECT 'us_states' AS dataset, NULL::VARCHAR AS state, NULL::INT AS period, count(*) AS row_count FROM states_dimension
UNION ALL
SELECT 'temperature_us_states', nullif(state_name, ''), year, count(*) FROM temperature_dimension GROUP BY ALL
UNION ALL
SELECT 'immigration_data', nullif(state, ''), arrival_month, count(*) FROM visits GROUP BY ALL
