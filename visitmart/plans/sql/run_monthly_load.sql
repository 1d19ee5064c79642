-- uses: visits, state_populations, month_temperatures
SELECT state, arrival_year, arrival_month, count(*) AS visits, sum(stayed_days)::BIGINT AS stay_days,
    population, temperature
FROM visits JOIN state_populations USING (state) LEFT JOIN month_temperatures USING (state, arrival_month)
GROUP BY ALL
