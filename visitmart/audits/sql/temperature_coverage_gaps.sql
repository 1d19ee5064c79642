-- uses: visits, month_temperatures
SELECT state, arrival_month,
    CASE WHEN t.readings IS NULL THEN 'missing' WHEN temperature IS NULL THEN 'null_reading' ELSE 'ambiguous' END
        AS problem,
    count(*) AS visits, coalesce(t.readings, 0) AS readings
FROM visits LEFT JOIN month_temperatures t USING (state, arrival_month)
WHERE temperature IS NULL OR t.readings > 1
GROUP BY ALL
