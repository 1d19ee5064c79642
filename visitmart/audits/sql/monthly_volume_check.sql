WITH calendar AS (
    SELECT year(month)::INT AS arrival_year, month(month)::INT AS arrival_month, month
    FROM generate_series(DATE '2014-01-01', DATE '2016-12-01', INTERVAL 1 MONTH) AS due(month)
), counts AS (
    SELECT i94yr::INT AS arrival_year, i94mon::INT AS arrival_month, count(*) AS filed FROM arrival_records GROUP BY ALL
), months AS (
    FROM calendar FULL JOIN counts USING (arrival_year, arrival_month)
), compared AS (
    SELECT arrival_year, arrival_month, month, coalesce(filed, 0) AS records,
        (SELECT median(filed) FROM months WHERE abs(date_diff('month', month, own.month)) IN (1, 2)) AS expected
    FROM months AS own
)
SELECT * EXCLUDE (month),
    CASE
        WHEN month IS NULL THEN 'unexpected'
        WHEN records = 0 THEN 'missing'
        WHEN records < expected / 2 THEN 'thin'
        WHEN records > expected * 2 THEN 'swollen'
        ELSE 'ok'
    END AS verdict
FROM compared
