WITH s AS (
    SELECT DISTINCT year, airline_id, origin_airport_id, dest_airport_id
    FROM domestic_market WHERE class = 'F' AND airline_id IS NOT NULL
),
c AS (SELECT year, airline_id, COUNT(*) AS routes FROM s GROUP BY year, airline_id),
p AS (
    SELECT x.year, x.airline_id AS airline_a, y.airline_id AS airline_b, COUNT(*) AS shared_routes
    FROM s AS x JOIN s AS y
      ON x.year = y.year AND x.origin_airport_id = y.origin_airport_id
     AND x.dest_airport_id = y.dest_airport_id AND x.airline_id < y.airline_id
    GROUP BY x.year, x.airline_id, y.airline_id
)
SELECT p.year, p.airline_a, p.airline_b, CAST(p.shared_routes AS BIGINT) AS shared_routes,
       CAST(ca.routes AS BIGINT) AS routes_a, CAST(cb.routes AS BIGINT) AS routes_b
FROM p
JOIN c AS ca ON ca.year = p.year AND ca.airline_id = p.airline_a
JOIN c AS cb ON cb.year = p.year AND cb.airline_id = p.airline_b
