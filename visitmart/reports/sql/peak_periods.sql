-- uses: visits
SELECT (row_number() OVER (ORDER BY count(*) DESC, arrival_year, arrival_month))::INT AS place,
    arrival_year, arrival_month, count(*) AS visits, count(*) / avg(count(*)) OVER () AS ratio_to_mean
FROM visits
GROUP BY arrival_year, arrival_month
ORDER BY place
LIMIT 10
