-- uses: eligible_records
SELECT arrival_year, arrival_month, state,
    DATE '1960-01-01' + arrdate::INT AS arrival_date,
    DATE '1960-01-01' + depdate::INT AS departure_date,
    i94bir::INT AS age, i94visa::INT AS visa_code, gender,
    CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' ELSE 'Student' END AS visa_categories,
    (depdate - arrdate)::INT AS stayed_days,
    min(source_file) AS first_file
FROM eligible_records
GROUP BY arrival_year, arrival_month, state, arrdate, depdate, i94bir, i94visa, gender
