-- uses: visits
SELECT state, count(*) AS visits, count(stayed_days) AS known_stays, avg(stayed_days) AS avg_stay,
    min(stayed_days) AS min_stay, max(stayed_days) AS max_stay
FROM visits
GROUP BY state
