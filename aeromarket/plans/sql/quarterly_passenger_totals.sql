SELECT year, quarter, class, CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS passengers,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT airline_id) AS BIGINT) AS carriers,
       CAST(COUNT(DISTINCT (origin_airport_id, dest_airport_id)) AS BIGINT) AS routes
FROM domestic_market GROUP BY year, quarter, class
