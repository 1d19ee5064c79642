SELECT *,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile BETWEEN '19000101' AND '21991231'
        THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed_on
FROM arrival_records
