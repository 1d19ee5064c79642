-- uses: ingest_arrival_json, state_populations
WITH filed AS (
    SELECT DISTINCT i94yr, i94mon, i94addr, arrdate, depdate, i94bir, i94visa, gender
    FROM ingest_arrival_json
    WHERE i94mode = 1 AND i94addr IN (SELECT state FROM state_populations)
)
-- Day -21914 is 1900-01-01, and day 87658 is 2199-12-31.
SELECT i94yr AS arrival_year, i94mon AS arrival_month, i94addr AS state,
    DATE '1960-01-01' + (CASE WHEN trunc(arrdate) BETWEEN -21914 AND 87658 THEN trunc(arrdate) END)::INT
        AS arrival_date,
    DATE '1960-01-01' + (CASE WHEN trunc(depdate) BETWEEN -21914 AND 87658 THEN trunc(depdate) END)::INT
        AS departure_date,
    i94bir AS age, CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' ELSE 'Student' END AS visa_categories,
    gender, (departure_date - arrival_date)::INT AS stayed_days
FROM filed
