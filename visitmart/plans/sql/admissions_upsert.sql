SELECT admnum, source_file, cicid, i94addr AS state, i94visa::INT AS visa_code,
    DATE '1960-01-01' + arrdate::INT AS arrival_date, DATE '1960-01-01' + depdate::INT AS departure_date,
    min(source_file) OVER (PARTITION BY admnum) AS first_file
FROM arrival_records
WHERE admnum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY admnum ORDER BY source_file DESC, cicid DESC) = 1
