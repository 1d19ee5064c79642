SELECT line_id, line_text,
    [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)] AS fields,
    [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INT) END FOR field IN fields] AS numbers
FROM city_csv_lines
