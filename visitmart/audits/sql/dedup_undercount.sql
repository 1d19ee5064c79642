-- uses: eligible_records
WITH by_visit AS (
    SELECT state, arrival_year, arrival_month, sum(records)::BIGINT AS records, count(*) AS visits,
        count(*) FILTER (numbers > 1) AS merged_visits
    FROM (
        SELECT state, arrival_year, arrival_month, count(*) AS records, count(DISTINCT admnum) AS numbers
        FROM eligible_records
        GROUP BY state, arrival_year, arrival_month, arrdate, depdate, i94bir, i94visa, gender)
    GROUP BY ALL
), by_admission AS (
    SELECT state, arrival_year, arrival_month, count(admnum) AS admissions,
        count(admnum) FILTER (variants > 1) AS split_admissions
    FROM (
        SELECT state, arrival_year, arrival_month, admnum,
            count(DISTINCT (arrdate, depdate, i94bir, i94visa, gender)) AS variants
        FROM eligible_records
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT state, arrival_year, arrival_month, records, visits, admissions, merged_visits, split_admissions,
    visits / nullif(admissions, 0) AS visits_per_admission
FROM by_visit JOIN by_admission USING (state, arrival_year, arrival_month)
