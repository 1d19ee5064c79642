-- uses: visits
SELECT state, arrival_year, arrival_month, count(*) AS visits,
    (sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month))::BIGINT AS combined_visits
FROM visits
WHERE state IN ('QV', 'BM', 'NA', '12', 'ZZ')
GROUP BY state, arrival_year, arrival_month
