SELECT i94res::INT AS residence, i94port AS port, i94addr AS state, count(*) AS records
FROM arrival_records
WHERE i94mode = 1 AND i94res IS NOT NULL AND i94port IS NOT NULL AND i94addr IS NOT NULL
GROUP BY ALL
