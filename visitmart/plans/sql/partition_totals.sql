-- uses: visits
SELECT state, arrival_month, count(*) AS visits, sum(stayed_days)::BIGINT AS stay_days
FROM visits
GROUP BY ALL
