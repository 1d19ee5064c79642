-- uses: temperature_vs_arrivals, state_populations
SELECT state, arrival_month, population, 1000 * visits / nullif(population, 0) AS visits_per_1000, temperature
FROM temperature_vs_arrivals JOIN state_populations USING (state)
