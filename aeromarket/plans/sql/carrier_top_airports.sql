WITH ends AS (
    SELECT year, airline_id, origin_airport_id AS airport_id, passengers FROM domestic_market
    UNION ALL
    SELECT year, airline_id, dest_airport_id, passengers FROM domestic_market
),
a AS (SELECT year, airline_id, airport_id, COALESCE(SUM(passengers), 0) AS passengers FROM ends GROUP BY ALL),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year, airline_id ORDER BY passengers DESC, airport_id) AS pos,
           RANK() OVER (PARTITION BY year, airline_id ORDER BY passengers DESC) AS rk
    FROM a
)
SELECT year, airline_id, airport_id, CAST(passengers AS BIGINT) AS passengers, CAST(rk AS INTEGER) AS rank
FROM r WHERE pos <= 10
