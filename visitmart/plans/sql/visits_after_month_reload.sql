-- uses: published_visits
SELECT * EXCLUDE (first_file)
FROM published_visits
WHERE first_file < 'entries_2016_05' OR (arrival_year = 2016 AND arrival_month = 4)
