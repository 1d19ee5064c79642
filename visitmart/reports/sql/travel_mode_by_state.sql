-- uses: state_populations
SELECT state, CASE i94mode WHEN 1 THEN 'air' WHEN 2 THEN 'sea' WHEN 3 THEN 'land' ELSE 'unknown' END AS travel_mode,
    count(DISTINCT admnum) AS admissions, admissions / sum(admissions) OVER (PARTITION BY state) AS share
FROM arrival_records JOIN state_populations ON i94addr = state
WHERE admnum IS NOT NULL
GROUP BY state, travel_mode
