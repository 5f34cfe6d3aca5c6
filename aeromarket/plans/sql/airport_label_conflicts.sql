WITH ends AS (
    SELECT origin_airport_id AS airport_id, origin AS code, origin_city_name AS city_name FROM domestic_market
    UNION ALL
    SELECT dest_airport_id, dest, dest_city_name FROM domestic_market
),
l AS (SELECT airport_id, code, city_name, COUNT(*) AS uses FROM ends GROUP BY ALL),
k AS (SELECT airport_id FROM l GROUP BY airport_id HAVING COUNT(*) > 1)
SELECT l.airport_id, l.code, l.city_name, CAST(l.uses AS BIGINT) AS uses,
       COALESCE(l.code = a.code AND l.city_name = a.city_name, FALSE) AS in_lookup
FROM l JOIN k ON k.airport_id = l.airport_id
LEFT JOIN airports AS a ON a.airport_id = l.airport_id
