-- uses: temperature_fields
WITH checked AS (
    SELECT line_id,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN starts_with(line_text, 'dt,') THEN 'header'
            WHEN len(fields) <> 5 THEN 'field_count'
            WHEN real_date IS NULL THEN 'bad_date'
            WHEN fields[4] IS NULL OR fields[5] IS NULL
                OR NOT regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')
                OR NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')
                THEN 'bad_value'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS sound
    FROM temperature_fields
)
SELECT line_id, status, sound[1]::DATE AS dt, sound[2]::DOUBLE AS average_temperature,
    sound[3]::DOUBLE AS uncertainty, sound[4] AS state_name, sound[5] AS country
FROM checked
