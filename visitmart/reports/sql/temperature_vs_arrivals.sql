-- uses: visits, month_temperatures
SELECT state, arrival_month, count(*) AS visits, temperature
FROM visits JOIN month_temperatures USING (state, arrival_month)
GROUP BY ALL
