-- uses: eligible_records
SELECT ['month', 'year', 'state', 'all'][1 + bit_count(grouping(state, arrival_year, arrival_month))] AS grain,
    state, arrival_year, arrival_month, count(DISTINCT admnum) AS admissions
FROM eligible_records
WHERE admnum IS NOT NULL
GROUP BY ROLLUP (state, arrival_year, arrival_month)
HAVING count(*) > 0
