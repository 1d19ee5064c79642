-- uses: temperature_dimension
SELECT state_code AS state, month AS arrival_month, count(*) AS readings, avg(average_temperature) AS temperature
FROM temperature_dimension
WHERE state_code IS NOT NULL
GROUP BY ALL
