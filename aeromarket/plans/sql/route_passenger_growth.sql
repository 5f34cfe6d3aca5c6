WITH a AS (
    SELECT year, origin_airport_id, dest_airport_id, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
)
SELECT a.year, a.origin_airport_id, a.dest_airport_id, CAST(a.passengers AS BIGINT) AS passengers,
       CAST(p.passengers AS BIGINT) AS prev_passengers, CAST(a.passengers - p.passengers AS BIGINT) AS change,
       CAST(100.0 * (a.passengers - p.passengers) / NULLIF(p.passengers, 0) AS DOUBLE) AS growth_pct
FROM a LEFT JOIN a AS p
  ON p.origin_airport_id = a.origin_airport_id AND p.dest_airport_id = a.dest_airport_id AND p.year = a.year - 1
