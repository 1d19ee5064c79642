-- uses: total_arrivals_by_state_month, states_dimension
WITH yearly AS (
    SELECT state_code, year(dt)::INT AS temperature_year, month(dt) AS month, avg(average_temperature) AS temperature
    FROM state_temperatures JOIN states_dimension ON state_name = state
    WHERE country = 'United States' AND average_temperature IS NOT NULL
    GROUP BY ALL
)
SELECT state, arrival_year, arrival_month, visits, max(temperature_year) AS temperature_year,
    arg_max(temperature, temperature_year) AS temperature
FROM total_arrivals_by_state_month
LEFT JOIN yearly ON state_code = state AND month = arrival_month AND temperature_year <= arrival_year
GROUP BY ALL
