-- uses: visits
SELECT state, arrival_month, count(*) AS visits, count(DISTINCT arrival_year) AS year_count,
    count(*) / count(DISTINCT arrival_year) AS avg_visits
FROM visits
GROUP BY ALL
