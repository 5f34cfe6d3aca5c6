WITH ends AS (
    SELECT year, origin_airport_id AS airport_id, airline_id, passengers FROM domestic_market
    UNION ALL
    SELECT year, dest_airport_id, airline_id, passengers FROM domestic_market
),
a AS (
    SELECT year, airport_id, COALESCE(SUM(passengers), 0) AS passengers, COUNT(DISTINCT airline_id) AS carriers
    FROM ends GROUP BY year, airport_id
)
SELECT year, airport_id, CAST(passengers AS BIGINT) AS passengers, CAST(carriers AS BIGINT) AS carriers,
       CAST(1 + (SELECT COUNT(*) FROM a AS b WHERE b.year = a.year AND b.passengers > a.passengers) AS INTEGER) AS rank
FROM a
