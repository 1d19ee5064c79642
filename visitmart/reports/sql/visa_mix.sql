-- uses: visits
SELECT visa_categories, count(*) AS visits, count(*) / (SELECT count(*) FROM visits) AS share,
    count(*) FILTER (visa_code IS NULL OR visa_code NOT IN (1, 2, 3)) AS defaulted_visits
FROM visits
GROUP BY visa_categories
