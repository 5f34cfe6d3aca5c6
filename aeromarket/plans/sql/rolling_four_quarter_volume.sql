WITH a AS (
    SELECT airline_id, origin_airport_id, dest_airport_id, year, quarter, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market WHERE class = 'F' AND quarter IS NOT NULL GROUP BY ALL
)
SELECT a.airline_id, a.origin_airport_id, a.dest_airport_id, a.year, a.quarter, CAST(a.passengers AS BIGINT) AS passengers,
       CAST((SELECT SUM(b.passengers) FROM a AS b
             WHERE b.airline_id = a.airline_id AND b.origin_airport_id = a.origin_airport_id
               AND b.dest_airport_id = a.dest_airport_id
               AND b.year * 4 + b.quarter BETWEEN a.year * 4 + a.quarter - 3 AND a.year * 4 + a.quarter) AS BIGINT) AS trailing_4q
FROM a
