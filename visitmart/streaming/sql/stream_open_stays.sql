SELECT admnum, DATE '1960-01-01' + min(arrdate)::INT AS arrival_date,
    first(i94addr ORDER BY source_file DESC, cicid DESC) AS state,
    (DATE '2017-03-31' - arrival_date)::INT AS days_open
FROM arrival_records
WHERE admnum IS NOT NULL
GROUP BY admnum
HAVING count(depdate) = 0
