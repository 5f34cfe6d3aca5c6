SELECT origin, dest, unique_carrier_name AS airline, CAST(SUM(passengers) AS BIGINT) AS tot_passengers
FROM domestic_market
WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
GROUP BY origin, dest, unique_carrier_name
