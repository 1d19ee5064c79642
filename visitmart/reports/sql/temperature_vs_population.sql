-- uses: month_temperatures, state_populations
SELECT state, count(temperature) AS known_months, avg(temperature) AS avg_temperature, min(temperature) AS coldest,
    max(temperature) AS warmest, population, male_population, female_population, foreign_born
FROM month_temperatures JOIN state_populations USING (state)
GROUP BY ALL
