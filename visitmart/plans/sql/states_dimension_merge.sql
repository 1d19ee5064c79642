-- uses: states_dimension, load_states_dimension
WITH editions AS (
    SELECT *, false AS is_new FROM states_dimension UNION ALL SELECT *, true FROM load_states_dimension
)
SELECT state, state_code,
    arg_max(total_male_population, is_new::INT) AS total_male_population,
    arg_max(total_female_population, is_new::INT) AS total_female_population,
    arg_max(total_population, is_new::INT) AS total_population,
    arg_max(total_foreign_born, is_new::INT) AS total_foreign_born,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN NOT bool_or(is_new) THEN 'kept'
        WHEN count(DISTINCT (total_male_population, total_female_population, total_population, total_foreign_born)) = 1
            THEN 'unchanged'
        ELSE 'updated'
    END AS change,
    max(total_population) FILTER (NOT is_new) AS previous_population
FROM editions
GROUP BY state, state_code
