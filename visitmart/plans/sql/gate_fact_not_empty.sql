-- uses: visits
SELECT 'immigration_data' AS dataset, count(*) AS row_count,
    count(DISTINCT (state, arrival_month)) AS partition_count, count(*) > 0 AS passed
FROM visits
