SELECT *, i94addr AS state, i94yr::INT AS arrival_year, i94mon::INT AS arrival_month
FROM arrival_records
WHERE i94mode = 1 AND i94addr IN (SELECT state_code FROM city_demographics WHERE race = 'White')
