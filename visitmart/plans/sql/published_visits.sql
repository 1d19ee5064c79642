-- uses: visits
-- The fact without its person_id, which no statement can predict.
SELECT arrival_year::DOUBLE AS arrival_year, arrival_month::DOUBLE AS arrival_month, state, arrival_date,
    departure_date, age::DOUBLE AS age, visa_categories, gender, stayed_days, first_file
FROM visits
