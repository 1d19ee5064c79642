-- uses: visits, month_temperatures
WITH nights AS (
    SELECT state, visa_categories, arrival_date, unnest(range(stayed_days))::INT AS night
    FROM visits
    WHERE stayed_days > 0
)
SELECT nights.state, visa_categories, count(*) FILTER (night = 0) AS visits, count(*) AS nights,
    count(temperature) AS measured_nights, avg(temperature) AS avg_temperature
FROM nights
LEFT JOIN month_temperatures t ON t.state = nights.state AND t.arrival_month = month(arrival_date + night)
GROUP BY ALL
