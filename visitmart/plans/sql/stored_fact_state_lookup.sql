-- uses: published_visits
SELECT * EXCLUDE (first_file)
FROM published_visits
WHERE state = 'QV' AND arrival_month IN (6, 7, 8)
