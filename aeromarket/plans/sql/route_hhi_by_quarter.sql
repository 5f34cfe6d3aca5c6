WITH v AS (
    SELECT year, quarter, origin_airport_id, dest_airport_id, airline_id, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM domestic_market WHERE class = 'F' AND quarter IS NOT NULL GROUP BY ALL
)
SELECT year, quarter, origin_airport_id, dest_airport_id, CAST(SUM(v) AS BIGINT) AS total_passengers,
       CAST(COUNT(*) AS BIGINT) AS carriers,
       CAST((20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS BIGINT) AS hhi
FROM v GROUP BY year, quarter, origin_airport_id, dest_airport_id
