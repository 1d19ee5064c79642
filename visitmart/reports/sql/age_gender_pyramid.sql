-- uses: visits
SELECT state, CASE WHEN age BETWEEN 80 AND 120 THEN 80 WHEN age BETWEEN 0 AND 79 THEN age // 10 * 10 END AS age_band,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female,
    count(*) FILTER (gender IS NULL OR gender NOT IN ('M', 'F')) AS other,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
    sum(count(*)) OVER (PARTITION BY age_band) / sum(count(*)) OVER () AS national_share
FROM visits
GROUP BY state, age_band
