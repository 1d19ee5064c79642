-- uses: visits
SELECT state, arrival_month, count(*) AS visits, count(age) AS known_ages, avg(age) AS avg_age
FROM visits
GROUP BY ALL
