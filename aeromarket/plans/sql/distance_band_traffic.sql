SELECT year, CAST(FLOOR(distance / 500) * 500 AS INTEGER) AS band,
       CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS passengers,
       CAST(COALESCE(SUM(passengers * distance), 0) AS BIGINT) AS passenger_miles,
       CAST(COUNT(DISTINCT (origin_airport_id, dest_airport_id)) AS BIGINT) AS routes
FROM domestic_market WHERE class = 'F'
GROUP BY ALL
