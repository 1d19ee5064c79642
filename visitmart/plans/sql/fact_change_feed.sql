-- uses: eligible_records
WITH builds AS (
    SELECT i94yr AS arrival_year, i94mon AS arrival_month, state,
        DATE '1960-01-01' + arrdate::INT AS arrival_date, DATE '1960-01-01' + depdate::INT AS departure_date,
        i94bir AS age, CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' ELSE 'Student' END AS visa_categories,
        gender, bool_or(source_file >= 'entries_2014_07')::INT - bool_or(source_file < 'entries_2016_07')::INT AS gain
    FROM eligible_records
    GROUP BY i94yr, i94mon, state, arrdate, depdate, i94bir, i94visa, gender
)
SELECT * EXCLUDE (gain), if(sum(gain) > 0, 'insert', 'delete') AS change, abs(sum(gain))::BIGINT AS copies
FROM builds
GROUP BY ALL
HAVING sum(gain) != 0
