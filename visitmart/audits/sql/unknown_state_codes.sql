-- uses: state_populations
SELECT i94addr, count(*) AS records, count(DISTINCT admnum) AS admissions, min(source_file) AS first_file,
    max(source_file) AS last_file, state AS repaired_code
FROM arrival_records
LEFT JOIN state_populations
    ON state = translate(trim(i94addr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE i94mode = 1 AND i94addr IS NOT NULL AND i94addr NOT IN (SELECT state FROM state_populations)
GROUP BY ALL
