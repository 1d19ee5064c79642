-- uses: ingest_arrival_json
SELECT folder, count(*) AS line_count, count(*) FILTER (status = 'blank') AS blank_lines,
    count(*) FILTER (status IN ('malformed', 'bad_type')) AS bad_lines,
    count(*) FILTER (i94mode = 1 AND i94addr IS NOT NULL) AS usable_lines,
    usable_lines > 0 AND bad_lines * 50 <= line_count AS passed
FROM ingest_arrival_json
GROUP BY folder
