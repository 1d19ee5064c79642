-- uses: visits
SELECT state, arrival_year, arrival_month, count(*) AS visits, avg(age) AS avg_age, avg(stayed_days) AS avg_stay,
    count(*) FILTER (first_file >= 'entries_2016_07') AS visits_added
FROM visits
GROUP BY ALL
