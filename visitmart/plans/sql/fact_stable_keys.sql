-- uses: visits
SELECT
    sha256(concat_ws('|', arrival_year, arrival_month, state, arrival_date, coalesce(departure_date::TEXT, '~'),
        coalesce(age::TEXT, '~'), coalesce(visa_code::TEXT, '~'), coalesce(gender, '~'))) AS person_id,
    arrival_year, arrival_month, state, arrival_date, departure_date, age, visa_code, gender
FROM visits
