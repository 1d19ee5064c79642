WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS line FROM arrival_json_lines
), checked AS (
    SELECT line_id, folder,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_has_all(['VARCHAR', 'NULL'], json_type(line, ['i94addr', 'gender']))
                AND list_has_all(
                    ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                    json_type(line, ['i94yr', 'i94mon', 'i94mode', 'arrdate', 'depdate', 'i94bir', 'i94visa']))
                THEN 'ok'
            ELSE 'bad_type'
        END AS status,
        CASE WHEN status = 'ok' THEN line END AS sound
    FROM parsed
)
SELECT line_id, folder, status,
    (sound ->> 'i94yr')::DOUBLE AS i94yr, (sound ->> 'i94mon')::DOUBLE AS i94mon,
    (sound ->> 'i94mode')::DOUBLE AS i94mode, sound ->> 'i94addr' AS i94addr,
    (sound ->> 'arrdate')::DOUBLE AS arrdate, (sound ->> 'depdate')::DOUBLE AS depdate,
    (sound ->> 'i94bir')::DOUBLE AS i94bir, (sound ->> 'i94visa')::DOUBLE AS i94visa, sound ->> 'gender' AS gender
FROM checked
