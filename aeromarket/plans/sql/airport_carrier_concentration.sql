WITH v AS (
    SELECT year, origin_airport_id, airline_id, SUM(passengers) AS v
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
r AS (
    SELECT year, origin_airport_id, SUM(v) AS t, SUM(CAST(v AS DOUBLE) * v) AS ss,
           arg_max(airline_id, (COALESCE(v, -1), -airline_id)) AS top
    FROM v GROUP BY year, origin_airport_id
)
SELECT year, origin_airport_id, CAST(t AS BIGINT) AS departing,
       CAST(CASE WHEN t <> 0 THEN 10000.0 * ss / (CAST(t AS DOUBLE) * t) END AS DOUBLE) AS hhi,
       CASE WHEN t <> 0 THEN top END AS top_airline
FROM r
