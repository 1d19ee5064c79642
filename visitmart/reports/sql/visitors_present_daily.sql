-- uses: visits
WITH kept AS (SELECT * FROM visits WHERE coalesce(stayed_days, 0) >= 0),
calendar AS (
    SELECT state,
        unnest((SELECT generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY) FROM kept))::DATE
            AS on_date
    FROM (SELECT DISTINCT state FROM kept)
), days_of_visits AS (
    SELECT state, arrival_date, departure_date,
        unnest(generate_series(
            arrival_date, least(departure_date, (SELECT max(arrival_date) FROM kept)), INTERVAL 1 DAY))::DATE AS on_date
    FROM kept
)
SELECT state, on_date, count(*) FILTER (arrival_date = on_date) AS arrivals,
    count(*) FILTER (departure_date = on_date) AS departures, count(*) FILTER (departure_date > on_date) AS present,
    count(arrival_date) FILTER (departure_date IS NULL) AS present_open
FROM calendar LEFT JOIN days_of_visits USING (state, on_date)
GROUP BY ALL
