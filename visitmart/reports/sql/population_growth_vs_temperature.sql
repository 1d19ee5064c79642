-- uses: city_fields, month_temperatures
WITH lines AS (
    SELECT 1 AS census, state_code AS state, city, race,
        total_population AS total, male_population AS male, female_population AS female
    FROM city_demographics
    UNION
    SELECT 2, fields[7], fields[1], fields[8], numbers[5], numbers[3], numbers[4] FROM city_fields WHERE len(fields) = 9
), figures AS (
    SELECT census, state, city,
        quantile_disc(total, 0.5) AS total, quantile_disc(male, 0.5) AS male, quantile_disc(female, 0.5) AS female
    FROM lines
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT state, count(a.census + b.census) AS cities,
        count(*) - count(a.census) AS new_cities, count(*) - count(b.census) AS lost_cities,
        sum(a.total + 0 * b.total)::BIGINT AS population, sum(b.total + 0 * a.total)::BIGINT AS next_population,
        next_population / nullif(population, 0) - 1 AS growth,
        sum(b.male + 0 * a.male) / nullif(sum(a.male + 0 * b.male), 0) - 1 AS male_growth,
        sum(b.female + 0 * a.female) / nullif(sum(a.female + 0 * b.female), 0) - 1 AS female_growth
    FROM (FROM figures WHERE census = 1) a FULL JOIN (FROM figures WHERE census = 2) b USING (state, city)
    GROUP BY state
)
SELECT *, (SELECT avg(temperature) FROM month_temperatures WHERE state = compared.state) AS avg_temperature
FROM compared
WHERE cities > 0
