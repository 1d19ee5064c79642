-- uses: daily_arrivals_moving_average
WITH checked AS (
    SELECT *, 2 * visits * count(*) OVER (PARTITION BY state) >= 3 * sum(visits) OVER (PARTITION BY state) AS busy
    FROM daily_arrivals_moving_average
), numbered AS (
    SELECT *, count(*) FILTER (NOT busy) OVER (PARTITION BY state ORDER BY arrival_date) AS quiet_days_before
    FROM checked
)
SELECT state, min(arrival_date) AS first_date, max(arrival_date) AS last_date, count(*)::INT AS day_count,
    sum(visits)::BIGINT AS visits, first(arrival_date ORDER BY visits DESC, arrival_date) AS peak_date
FROM numbered
WHERE busy
GROUP BY state, quiet_days_before
HAVING count(*) >= 3
