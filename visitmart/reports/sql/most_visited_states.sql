-- uses: visits, state_populations
SELECT (row_number() OVER (ORDER BY count(*) DESC, state))::INT AS place, state, state_name, count(*) AS visits,
    count(*) / (SELECT count(*) FROM visits) AS share
FROM visits JOIN state_populations USING (state)
GROUP BY state, state_name
ORDER BY place
LIMIT 10
