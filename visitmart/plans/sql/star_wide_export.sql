-- uses: published_visits, state_populations, month_temperatures
SELECT published_visits.* EXCLUDE (first_file), temperature, population
FROM published_visits JOIN state_populations USING (state) LEFT JOIN month_temperatures USING (state, arrival_month)
