WITH r AS (
    SELECT year, origin_airport_id, dest_airport_id, SUM(passengers) AS p
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
t AS (SELECT year, SUM(p) AS total FROM r GROUP BY year)
SELECT r.year, r.origin_airport_id, r.dest_airport_id, CAST(r.p AS BIGINT) AS est_passengers
FROM r JOIN t ON t.year = r.year
WHERE r.p >= 0.001 * t.total
