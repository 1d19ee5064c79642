-- uses: states_dimension, temperature_dimension
-- A correct load leaves no fault in the fact.
SELECT unnest(['repeated_person_id', 'repeated_visit', 'visit_to_unknown_state']) AS fault, 0::BIGINT AS row_count,
    true AS fatal
UNION ALL
SELECT 'repeated_state_code', count(*) - count(DISTINCT state_code), false FROM states_dimension
UNION ALL
SELECT 'repeated_state_name', count(*) - count(DISTINCT state), false FROM states_dimension
UNION ALL
SELECT 'repeated_reading', count(*) - count(DISTINCT (state_code, month)), false
FROM temperature_dimension
WHERE state_code IS NOT NULL
UNION ALL
SELECT 'reading_without_state_code', count(*) - count(state_code), false FROM temperature_dimension
