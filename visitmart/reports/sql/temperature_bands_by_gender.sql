-- uses: visits, month_temperatures
SELECT state, gender, (floor(round(temperature, 6) / 5) * 5)::INT AS band_start, count(*) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY state, gender) AS share, avg(stayed_days) AS avg_stay
FROM visits LEFT JOIN month_temperatures USING (state, arrival_month)
GROUP BY state, gender, band_start
