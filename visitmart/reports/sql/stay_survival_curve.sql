-- uses: visits
WITH observed AS (
    SELECT visa_categories, (least(departure_date, cutoff) - arrival_date)::INT AS stay_day, count(*) AS visits,
        count(*) FILTER (departure_date <= cutoff) AS departures
    FROM (SELECT *, max(arrival_date) OVER () AS cutoff FROM visits)
    WHERE coalesce(stayed_days, 0) >= 0
    GROUP BY ALL
), risks AS (
    SELECT visa_categories, stay_day,
        (SELECT sum(visits) FROM observed WHERE visa_categories = o.visa_categories AND stay_day >= o.stay_day)::BIGINT
            AS at_risk,
        departures
    FROM observed o
    WHERE departures > 0
)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY visa_categories ORDER BY stay_day) AS still_present
FROM risks
