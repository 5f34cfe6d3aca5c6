WITH s AS (
    SELECT year, airline_id, origin_airport_id, dest_airport_id, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
y AS (SELECT * FROM range(2016, 2024) AS t(y))
SELECT CAST(y.y AS INTEGER) AS year, s.airline_id, s.origin_airport_id, s.dest_airport_id, 'entry' AS event,
       CAST(s.passengers AS BIGINT) AS passengers
FROM y JOIN s ON s.year = y.y
WHERE NOT EXISTS (SELECT 1 FROM s AS p WHERE p.year = y.y - 1 AND p.airline_id = s.airline_id
                  AND p.origin_airport_id = s.origin_airport_id AND p.dest_airport_id = s.dest_airport_id)
UNION ALL
SELECT CAST(y.y AS INTEGER), s.airline_id, s.origin_airport_id, s.dest_airport_id, 'exit', CAST(s.passengers AS BIGINT)
FROM y JOIN s ON s.year = y.y - 1
WHERE NOT EXISTS (SELECT 1 FROM s AS n WHERE n.year = y.y AND n.airline_id = s.airline_id
                  AND n.origin_airport_id = s.origin_airport_id AND n.dest_airport_id = s.dest_airport_id)
