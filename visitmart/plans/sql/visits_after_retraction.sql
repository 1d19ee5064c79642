-- uses: eligible_records
SELECT i94yr AS arrival_year, i94mon AS arrival_month, state,
    DATE '1960-01-01' + arrdate::INT AS arrival_date, DATE '1960-01-01' + depdate::INT AS departure_date,
    i94bir AS age, CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' ELSE 'Student' END AS visa_categories,
    gender, (depdate - arrdate)::INT AS stayed_days
FROM eligible_records
WHERE source_file != 'entries_2016_07.sas7bdat'
GROUP BY i94yr, i94mon, state, arrdate, depdate, i94bir, i94visa, gender
