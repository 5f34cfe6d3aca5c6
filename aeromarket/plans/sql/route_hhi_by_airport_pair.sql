WITH f AS (
    SELECT year, quarter, airline_id, passengers,
           CASE WHEN origin_airport_id <= dest_airport_id THEN origin_airport_id ELSE dest_airport_id END AS airport_a,
           CASE WHEN origin_airport_id <= dest_airport_id THEN dest_airport_id ELSE origin_airport_id END AS airport_b,
           CASE WHEN origin_airport_id <= dest_airport_id THEN 'up' ELSE 'down' END AS direction
    FROM domestic_market WHERE class = 'F' AND quarter IS NOT NULL
),
v AS (
    SELECT year, quarter, airport_a, airport_b, airline_id, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM f GROUP BY year, quarter, airport_a, airport_b, airline_id
),
d AS (
    SELECT year, quarter, airport_a, airport_b, COUNT(DISTINCT direction) AS directions
    FROM f GROUP BY year, quarter, airport_a, airport_b
),
h AS (
    SELECT year, quarter, airport_a, airport_b, CAST(SUM(v) AS BIGINT) AS total_passengers,
           CAST(COUNT(*) AS BIGINT) AS carriers,
           CAST((20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS BIGINT) AS hhi
    FROM v GROUP BY year, quarter, airport_a, airport_b
)
SELECT h.year, h.quarter, h.airport_a, h.airport_b, h.total_passengers, h.carriers,
       CAST(d.directions AS BIGINT) AS directions, h.hhi
FROM h JOIN d USING (year, quarter, airport_a, airport_b)
