SELECT year, airline_id, CAST(COUNT(DISTINCT (origin_airport_id, dest_airport_id)) AS BIGINT) AS routes
FROM domestic_market WHERE class = 'F' GROUP BY year, airline_id
