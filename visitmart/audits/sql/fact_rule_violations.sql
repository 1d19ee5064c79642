-- uses: visits
WITH checked AS (
    SELECT arrival_year, arrival_month,
        unnest(['negative_stay', 'stay_over_year', 'bad_age', 'period_mismatch', 'defaulted_visa', 'bad_gender'])
            AS rule,
        unnest([
            stayed_days < 0,
            stayed_days > 365,
            age < 0 OR age > 120,
            year(arrival_date) <> arrival_year OR month(arrival_date) <> arrival_month,
            visa_code IS NULL OR visa_code NOT IN (1, 2, 3),
            gender NOT IN ('M', 'F', 'X', 'U')]) AS broken
    FROM visits
)
SELECT arrival_year, arrival_month, rule, count(*) AS visits, count(*) FILTER (broken) AS violations
FROM checked
GROUP BY ALL
