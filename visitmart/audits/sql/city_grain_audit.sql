WITH cities AS (
    SELECT state_code, city, coalesce(max(total_population), 0) AS size, count(*) FILTER (race = 'White') AS kept,
        count(DISTINCT total_population) AS figures, sum(total_population) FILTER (race = 'White') AS kept_population
    FROM city_demographics
    GROUP BY ALL
)
SELECT state_code, count(*) AS cities, count(*) FILTER (kept = 0) AS lost_cities,
    count(*) FILTER (kept >= 2) AS repeated_cities, count(*) FILTER (figures >= 2) AS conflicting_cities,
    coalesce(sum(kept_population), 0)::BIGINT AS dimension_population, sum(size)::BIGINT AS city_population,
    coalesce(sum(size) FILTER (kept = 0), 0)::BIGINT AS lost_population
FROM cities
GROUP BY state_code
