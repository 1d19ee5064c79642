-- uses: visits, month_temperatures
SELECT state, arrival_month, count(stayed_days) AS known_stays, avg(stayed_days) AS avg_stay, temperature
FROM visits JOIN month_temperatures USING (state, arrival_month)
GROUP BY ALL
