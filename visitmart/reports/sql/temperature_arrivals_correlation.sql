-- uses: temperature_vs_arrivals
SELECT state, count(*) AS points,
    CASE WHEN count(DISTINCT temperature::DECIMAL(18, 9)) > 1 AND count(DISTINCT visits) > 1
        THEN corr(visits, temperature) END AS correlation,
    CASE WHEN count(DISTINCT temperature::DECIMAL(18, 9)) > 1 THEN regr_slope(visits, temperature) END AS slope
FROM temperature_vs_arrivals
WHERE temperature IS NOT NULL
GROUP BY state
