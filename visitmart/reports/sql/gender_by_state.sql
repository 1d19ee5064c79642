-- uses: visits, state_populations
SELECT state, gender, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
    male_population AS total_male_population, female_population AS total_female_population,
    1000 * count(*) / nullif(CASE gender WHEN 'M' THEN male_population WHEN 'F' THEN female_population END, 0)
        AS visits_per_1000
FROM visits JOIN state_populations USING (state)
GROUP BY state, gender, male_population, female_population
