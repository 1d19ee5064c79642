-- uses: visits
SELECT state, arrival_year, arrival_month, count(*) AS visits, avg(age) AS avg_age, max(arrival_date) AS last_arrival
FROM visits
GROUP BY ALL
