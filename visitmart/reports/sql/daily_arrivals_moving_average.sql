-- uses: visits
WITH calendar AS (
    SELECT state,
        unnest((SELECT generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY) FROM visits))::DATE
            AS arrival_date
    FROM (SELECT DISTINCT state FROM visits)
), daily AS (
    SELECT state, arrival_date, count(arrival_year) AS visits
    FROM calendar LEFT JOIN visits USING (state, arrival_date)
    GROUP BY ALL
)
SELECT *, avg(visits) OVER (by_day ROWS 6 PRECEDING) AS avg_7, avg(visits) OVER (by_day ROWS 27 PRECEDING) AS avg_28
FROM daily
WINDOW by_day AS (PARTITION BY state ORDER BY arrival_date)
