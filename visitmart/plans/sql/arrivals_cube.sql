-- uses: visits
SELECT grouping(state, arrival_year, arrival_month, visa_categories, gender)::INT AS rolled_up,
    state, arrival_year, arrival_month, visa_categories, gender,
    count(*) AS visits, avg(age) AS avg_age, avg(stayed_days) AS avg_stay
FROM visits
GROUP BY CUBE (state, arrival_year, arrival_month, visa_categories, gender)
HAVING count(*) > 0
