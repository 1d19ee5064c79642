-- uses: dated_records
SELECT DISTINCT admnum, opening.filed_on AS opened_on, closing.filed_on AS closed_on,
    (closing.depdate - opening.arrdate)::INT AS stayed_days
FROM (SELECT DISTINCT admnum, filed_on, arrdate FROM dated_records WHERE depdate IS NULL) opening
JOIN (SELECT DISTINCT admnum, filed_on, depdate FROM dated_records WHERE depdate IS NOT NULL) closing USING (admnum)
WHERE closing.filed_on - opening.filed_on BETWEEN 0 AND 90
