WITH objects AS (
    SELECT line_id, folder, line_text FROM arrival_json_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
), entries AS (
    SELECT folder, key AS field,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type = 'BOOLEAN' THEN 'boolean'
            WHEN type IN ('OBJECT', 'ARRAY') THEN 'nested'
            WHEN type <> 'NULL' THEN 'number'
        END AS kind
    FROM objects, json_each(line_text)
    QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1
), grid AS (
    SELECT folder, unnest((SELECT list(DISTINCT field) FROM entries)) AS field, objects
    FROM (SELECT folder, count(*) AS objects FROM objects GROUP BY folder)
)
SELECT folder, field, objects,
    count(*) FILTER (kind = 'number') AS numbers, count(*) FILTER (kind = 'string') AS strings,
    count(*) FILTER (kind = 'boolean') AS booleans, count(*) FILTER (kind = 'nested') AS nested,
    objects - count(kind) AS missing,
    CASE count(DISTINCT kind) WHEN 0 THEN 'absent' WHEN 1 THEN min(kind) ELSE 'mixed' END AS inferred_type
FROM grid LEFT JOIN entries USING (folder, field)
GROUP BY folder, field, objects
