-- uses: states_dimension, load_states_dimension
WITH names AS (
    SELECT false AS later, state AS state_name, state_code FROM states_dimension
    UNION ALL
    SELECT true, state, state_code FROM load_states_dimension
), air_visits AS (
    SELECT DISTINCT i94yr, i94mon, i94addr, arrdate, depdate, i94bir, i94visa, gender FROM arrival_records WHERE i94mode = 1
), holdings AS (
    SELECT later, state_code, count(dt) AS readings, (SELECT count(*) FROM air_visits WHERE i94addr = state_code) AS visits
    FROM names
    LEFT JOIN (FROM state_temperatures WHERE year(dt) = 2012 AND country = 'United States') USING (state_name)
    WHERE state_code IS NOT NULL
    GROUP BY later, state_code
)
SELECT state_code AS state,
    CASE WHEN bool_and(later) THEN 'added' WHEN bool_or(later) THEN 'kept' ELSE 'removed' END AS change,
    max(if(later, 0, visits)) AS visits_before, max(if(later, visits, 0)) AS visits_after,
    max(if(later, 0, readings)) AS readings_before, max(if(later, readings, 0)) AS readings_after
FROM holdings
GROUP BY state_code
