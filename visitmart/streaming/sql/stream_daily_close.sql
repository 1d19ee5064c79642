WITH files AS (SELECT source_file, max(arrdate) AS latest FROM arrival_records GROUP BY source_file),
marks AS (
    SELECT source_file, (SELECT max(latest) FROM files WHERE source_file < f.source_file) AS mark FROM files f
)
SELECT DATE '1960-01-01' + arrdate::INT AS arrival_date,
    count(*) FILTER (mark IS NULL OR mark - arrdate <= 14) AS on_time_records,
    count(*) FILTER (mark - arrdate > 14) AS late_records, (SELECT max(latest) FROM files) - arrdate > 14 AS closed
FROM arrival_records JOIN marks USING (source_file)
WHERE i94mode = 1
GROUP BY arrdate
