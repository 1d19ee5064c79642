SELECT line_id, line_text,
    [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields,
    CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[1] >= '0001'
        THEN try_cast(fields[1] AS DATE) END AS real_date,
    CASE WHEN regexp_full_match(fields[2], '[-+.eE0-9]+') AND isfinite(try_cast(fields[2] AS DOUBLE))
        THEN try_cast(fields[2] AS DOUBLE) END AS reading
FROM temperature_csv_lines
