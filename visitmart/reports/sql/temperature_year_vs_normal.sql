WITH monthly AS (
    SELECT country, state_name, year(dt) AS year, month(dt)::INT AS month, avg(average_temperature) AS value
    FROM state_temperatures
    WHERE average_temperature IS NOT NULL
    GROUP BY ALL
)
SELECT country, state_name, month, chosen.value AS temperature, count(earlier.value) AS normal_years,
    avg(earlier.value) AS normal, chosen.value - avg(earlier.value) AS anomaly,
    stddev_samp(earlier.value) AS normal_stddev
FROM (SELECT * FROM monthly WHERE year = 2012) chosen
LEFT JOIN (SELECT * FROM monthly WHERE year BETWEEN 1982 AND 2011) earlier USING (country, state_name, month)
GROUP BY country, state_name, month, chosen.value
