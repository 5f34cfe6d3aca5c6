WITH f AS (
    SELECT year, quarter, airline_id, origin_airport_id, dest_airport_id, passengers
    FROM domestic_market
    WHERE class = 'F' AND year IS NOT NULL AND quarter IS NOT NULL
),
served AS (
    SELECT year, quarter, origin_airport_id, dest_airport_id, airline_id, SUM(passengers) AS p
    FROM f WHERE airline_id IS NOT NULL
    GROUP BY year, quarter, origin_airport_id, dest_airport_id, airline_id
),
now AS (
    SELECT x.year * 4 + x.quarter - 1 AS q, x.airline_id AS airline_a, y.airline_id AS airline_b,
           COUNT(*) AS shared_routes,
           COALESCE(SUM(x.p), 0) AS passengers_a,
           COALESCE(SUM(y.p), 0) AS passengers_b
    FROM served AS x JOIN served AS y
      ON x.year = y.year AND x.quarter = y.quarter
     AND x.origin_airport_id = y.origin_airport_id AND x.dest_airport_id = y.dest_airport_id
     AND x.airline_id < y.airline_id
    GROUP BY 1, 2, 3
),
covered AS (SELECT DISTINCT year * 4 + quarter - 1 AS q FROM f),
k AS (
    SELECT q, airline_a, airline_b FROM now
    UNION
    SELECT q + 1, airline_a, airline_b FROM now
)
SELECT CAST(k.q // 4 AS INTEGER) AS year,
       CAST(k.q % 4 + 1 AS INTEGER) AS quarter,
       k.airline_a, k.airline_b,
       CAST(COALESCE(n.shared_routes, 0) AS BIGINT) AS shared_routes,
       CAST(COALESCE(n.passengers_a, 0) AS BIGINT) AS passengers_a,
       CAST(COALESCE(n.passengers_b, 0) AS BIGINT) AS passengers_b,
       CAST(COALESCE(p.shared_routes, 0) AS BIGINT) AS prev_shared_routes,
       CAST(COALESCE(n.shared_routes, 0) - COALESCE(p.shared_routes, 0) AS BIGINT) AS shared_routes_change
FROM k
JOIN covered AS c ON c.q = k.q
LEFT JOIN now AS n ON n.q = k.q AND n.airline_a = k.airline_a AND n.airline_b = k.airline_b
LEFT JOIN now AS p ON p.q = k.q - 1 AND p.airline_a = k.airline_a AND p.airline_b = k.airline_b
