-- uses: total_arrivals_by_state_month
WITH ranked AS (
    SELECT arrival_year, arrival_month, state, (rank() OVER (period ORDER BY visits DESC))::INT AS place, visits,
        visits / sum(visits) OVER period AS share
    FROM total_arrivals_by_state_month
    WINDOW period AS (PARTITION BY arrival_year, arrival_month)
)
SELECT later.*, earlier.place AS previous_place
FROM ranked later
LEFT JOIN ranked earlier ON earlier.state = later.state
    AND earlier.arrival_year * 12 + earlier.arrival_month + 1 = later.arrival_year * 12 + later.arrival_month
WHERE later.place <= 5
