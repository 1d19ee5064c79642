WITH contents AS (
    SELECT * EXCLUDE (source_file), list(DISTINCT source_file) AS files FROM arrival_records GROUP BY ALL
)
SELECT source_file, first_file, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM (SELECT unnest(files) AS source_file, list_min(files) AS first_file FROM contents)
GROUP BY source_file, first_file
QUALIFY first_file <> source_file
