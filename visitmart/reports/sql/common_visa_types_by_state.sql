-- uses: eligible_records
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY admissions DESC, visatype))::INT AS place,
    visatype, admissions, admissions / sum(admissions) OVER (PARTITION BY state) AS share
FROM (
    SELECT state, visatype, count(DISTINCT admnum) AS admissions
    FROM eligible_records
    WHERE admnum IS NOT NULL AND visatype IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 3
