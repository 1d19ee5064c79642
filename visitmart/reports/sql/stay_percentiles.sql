-- uses: visits
SELECT state, visa_categories, n AS known_stays, stays[(n * 25 + 99) // 100] AS p25,
    stays[(n * 50 + 99) // 100] AS p50, stays[(n * 75 + 99) // 100] AS p75, stays[(n * 90 + 99) // 100] AS p90,
    stays[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT state, visa_categories, count(*) AS n, list(stayed_days ORDER BY stayed_days) AS stays
    FROM visits
    WHERE stayed_days IS NOT NULL
    GROUP BY ALL)
