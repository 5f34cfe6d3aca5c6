WITH a AS (
    SELECT year, origin_airport_id, dest_airport_id, COALESCE(SUM(passengers), 0) AS passengers,
           COUNT(DISTINCT airline_id) AS carriers
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY passengers DESC, origin_airport_id, dest_airport_id) AS pos,
           1 + (SELECT COUNT(*) FROM a AS b WHERE b.year = a.year AND b.passengers > a.passengers) AS rk
    FROM a
)
SELECT year, origin_airport_id, dest_airport_id, CAST(passengers AS BIGINT) AS passengers,
       CAST(carriers AS BIGINT) AS carriers, CAST(rk AS INTEGER) AS rank
FROM r WHERE pos <= 20
