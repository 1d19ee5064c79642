-- uses: visits
SELECT state, arrival_year, arrival_month, count(*) AS visits
FROM visits
GROUP BY ALL
