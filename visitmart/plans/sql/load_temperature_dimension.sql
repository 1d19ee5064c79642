-- uses: temperature_fields, states_dimension
SELECT year(real_date)::INT AS year, month(real_date)::INT AS month, reading AS "AverageTemperature",
    fields[4] AS "State", state_code
FROM temperature_fields LEFT JOIN states_dimension ON fields[4] = states_dimension.state
WHERE year(real_date) = 2012 AND fields[5] = 'United States'
