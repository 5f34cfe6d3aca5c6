WITH f AS (SELECT * FROM domestic_market WHERE class = 'F'),
r AS (SELECT year, airline_id, origin_airport_id, dest_airport_id, SUM(passengers) AS p FROM f GROUP BY ALL),
n AS (SELECT year, origin_airport_id, dest_airport_id, COUNT(*) AS k FROM r GROUP BY ALL),
ap AS (
    SELECT year, airline_id, COUNT(DISTINCT a) AS airports FROM (
        SELECT year, airline_id, origin_airport_id AS a FROM f UNION ALL SELECT year, airline_id, dest_airport_id FROM f
    ) GROUP BY year, airline_id
)
SELECT r.year, r.airline_id, CAST(COUNT(*) AS BIGINT) AS routes, CAST(MAX(ap.airports) AS BIGINT) AS airports,
       CAST(COALESCE(SUM(r.p), 0) AS BIGINT) AS passengers, CAST(COUNT(CASE WHEN n.k > 1 THEN 1 END) AS BIGINT) AS contested_routes
FROM r JOIN n USING (year, origin_airport_id, dest_airport_id)
JOIN ap ON ap.year = r.year AND ap.airline_id IS NOT DISTINCT FROM r.airline_id
GROUP BY r.year, r.airline_id
