-- uses: dated_records
SELECT i94yr::INT AS arrival_year, i94mon::INT AS arrival_month, count(*) AS records,
    count(*) - count(delay) AS undated, count(*) FILTER (delay <= 1) AS prompt,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week, count(*) FILTER (delay BETWEEN 8 AND 31) AS within_month,
    count(*) FILTER (delay > 31) AS later, avg(delay) AS avg_delay, max(delay)::INT AS max_delay
FROM (SELECT *, filed_on - (DATE '1960-01-01' + arrdate::INT) AS delay FROM dated_records)
GROUP BY ALL
