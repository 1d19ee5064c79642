-- uses: city_fields
SELECT fields[2] AS state, fields[7] AS state_code,
    sum(coalesce(numbers[3], 0))::BIGINT AS total_male_population,
    sum(coalesce(numbers[4], 0))::BIGINT AS total_female_population,
    sum(coalesce(numbers[5], 0))::BIGINT AS total_population,
    sum(coalesce(numbers[6], 0))::BIGINT AS total_foreign_born
FROM city_fields
WHERE fields[8] = 'White'
GROUP BY ALL
ORDER BY state NULLS FIRST, state_code NULLS FIRST
