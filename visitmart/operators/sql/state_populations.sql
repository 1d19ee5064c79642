SELECT state_code AS state, min(state_name) AS state_name,
    sum(coalesce(total_population, 0))::BIGINT AS population,
    sum(coalesce(male_population, 0))::BIGINT AS male_population,
    sum(coalesce(female_population, 0))::BIGINT AS female_population,
    sum(coalesce(foreign_born, 0))::BIGINT AS foreign_born
FROM city_demographics
WHERE race = 'White'
GROUP BY state_code
