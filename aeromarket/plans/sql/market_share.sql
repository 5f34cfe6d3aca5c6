WITH v AS (
    SELECT origin, dest, unique_carrier_name AS airline, SUM(passengers) AS tot
    FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
    GROUP BY origin, dest, unique_carrier_name
),
t AS (SELECT *, SUM(tot) OVER (PARTITION BY origin, dest) AS route_total FROM v)
SELECT origin, dest, airline, CAST(tot AS BIGINT) AS tot_passengers,
       CAST(route_total AS BIGINT) AS passengers_per_route,
       CAST(100.0 * tot / NULLIF(route_total, 0) AS DOUBLE) AS market_share
FROM t
