-- uses: total_arrivals_by_state_month
SELECT state, arrival_year,
    coalesce(max(visits) FILTER (arrival_month = 1), 0) AS visits_jan,
    coalesce(max(visits) FILTER (arrival_month = 2), 0) AS visits_feb,
    coalesce(max(visits) FILTER (arrival_month = 3), 0) AS visits_mar,
    coalesce(max(visits) FILTER (arrival_month = 4), 0) AS visits_apr,
    coalesce(max(visits) FILTER (arrival_month = 5), 0) AS visits_may,
    coalesce(max(visits) FILTER (arrival_month = 6), 0) AS visits_jun,
    coalesce(max(visits) FILTER (arrival_month = 7), 0) AS visits_jul,
    coalesce(max(visits) FILTER (arrival_month = 8), 0) AS visits_aug,
    coalesce(max(visits) FILTER (arrival_month = 9), 0) AS visits_sep,
    coalesce(max(visits) FILTER (arrival_month = 10), 0) AS visits_oct,
    coalesce(max(visits) FILTER (arrival_month = 11), 0) AS visits_nov,
    coalesce(max(visits) FILTER (arrival_month = 12), 0) AS visits_dec,
    sum(visits)::BIGINT AS visits_total, first(arrival_month ORDER BY visits DESC, arrival_month) AS peak_month
FROM total_arrivals_by_state_month
GROUP BY state, arrival_year
