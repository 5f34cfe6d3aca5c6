WITH v AS (
    SELECT year, origin_airport_id, dest_airport_id, airline_id, SUM(passengers) AS v
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
r AS (
    SELECT year, SUM(v) AS t, 10000.0 * SUM(CAST(v AS DOUBLE) * v) / (CAST(SUM(v) AS DOUBLE) * SUM(v)) AS hhi
    FROM v GROUP BY year, origin_airport_id, dest_airport_id HAVING SUM(v) > 0
)
SELECT year, CAST(COUNT(*) AS BIGINT) AS routes, CAST(AVG(hhi) AS DOUBLE) AS mean_hhi,
       CAST(SUM(t * hhi) / SUM(t) AS DOUBLE) AS weighted_hhi
FROM r GROUP BY year
