-- uses: month_temperatures
WITH entered AS (
    SELECT state_code, city, i94mon::INT AS arrival_month, count(DISTINCT admnum) AS admissions
    FROM arrival_records JOIN entry_ports ON i94port = port_code
    WHERE i94mode = 1 AND admnum IS NOT NULL AND city IS NOT NULL AND state_code IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT state_code, city, max(total_population)::BIGINT AS population FROM city_demographics GROUP BY ALL
)
SELECT state_code, city, entered.arrival_month, admissions, population,
    1000 * admissions / nullif(population, 0) AS admissions_per_1000, temperature
FROM entered
LEFT JOIN sizes USING (state_code, city)
LEFT JOIN month_temperatures t ON t.state = state_code AND t.arrival_month = entered.arrival_month
