-- uses: states_dimension
SELECT year(dt)::INT AS year, month(dt)::INT AS month, average_temperature, state_name, state_code
FROM state_temperatures LEFT JOIN states_dimension ON state_name = state
WHERE year(dt) = 2012 AND country = 'United States'
