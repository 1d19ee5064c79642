SELECT state_name AS state, state_code,
    sum(coalesce(male_population, 0))::BIGINT AS total_male_population,
    sum(coalesce(female_population, 0))::BIGINT AS total_female_population,
    sum(coalesce(total_population, 0))::BIGINT AS total_population,
    sum(coalesce(foreign_born, 0))::BIGINT AS total_foreign_born
FROM city_demographics
WHERE race = 'White'
GROUP BY state_name, state_code
