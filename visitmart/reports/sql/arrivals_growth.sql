-- uses: total_arrivals_by_state_month
WITH months AS (SELECT *, arrival_year * 12 + arrival_month AS number FROM total_arrivals_by_state_month)
SELECT m.state, m.arrival_year, m.arrival_month, m.visits,
    coalesce(month_ago.visits, 0) AS previous_month, coalesce(year_ago.visits, 0) AS previous_year,
    m.visits / month_ago.visits - 1 AS month_growth, m.visits / year_ago.visits - 1 AS year_growth,
    (SELECT sum(visits) FROM months WHERE state = m.state AND arrival_year = m.arrival_year AND number <= m.number)
        ::BIGINT AS year_to_date
FROM months m
LEFT JOIN months month_ago ON month_ago.state = m.state AND month_ago.number = m.number - 1
LEFT JOIN months year_ago ON year_ago.state = m.state AND year_ago.number = m.number - 12
