-- uses: visits, state_populations
SELECT state, count(arrival_year) AS visits, population, foreign_born,
    1000 * count(arrival_year) / nullif(population, 0) AS visits_per_1000,
    1000 * count(arrival_year) / nullif(foreign_born, 0) AS visits_per_1000_foreign_born
FROM state_populations LEFT JOIN visits USING (state)
GROUP BY state, population, foreign_born
