WITH a AS (
    SELECT year, airline_id, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market WHERE class = 'F' GROUP BY year, airline_id
),
r AS (SELECT *, 1 + (SELECT COUNT(*) FROM a AS b WHERE b.year = a.year AND b.passengers > a.passengers) AS rk FROM a)
SELECT r.year, r.airline_id, CAST(r.passengers AS BIGINT) AS passengers, CAST(r.rk AS INTEGER) AS rank,
       CAST(p.passengers AS BIGINT) AS prev_passengers, CAST(p.rk AS INTEGER) AS prev_rank,
       CAST(100.0 * (r.passengers - p.passengers) / NULLIF(p.passengers, 0) AS DOUBLE) AS growth_pct
FROM r LEFT JOIN r AS p ON p.airline_id = r.airline_id AND p.year = r.year - 1
