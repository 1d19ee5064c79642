-- uses: temperature_fields
WITH history AS (
    SELECT country, state_name, dt, avg(average_temperature) AS stored FROM state_temperatures GROUP BY ALL
), released AS (
    SELECT fields[5] AS country, fields[4] AS state_name, real_date AS dt, arg_max(reading, line_id) AS revised
    FROM temperature_fields
    WHERE len(fields) = 5 AND real_date IS NOT NULL AND reading IS NOT NULL
        AND fields[4] IS NOT NULL AND fields[5] IS NOT NULL
    GROUP BY ALL
)
SELECT country, state_name, dt, coalesce(revised, stored) AS average_temperature, stored AS previous_temperature,
    CASE WHEN history.dt IS NULL THEN 'inserted' WHEN revised IS NULL THEN 'kept' ELSE 'replaced' END AS change
FROM history FULL JOIN released USING (country, state_name, dt)
