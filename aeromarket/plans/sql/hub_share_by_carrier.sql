WITH hubs AS (SELECT DISTINCT airport_id FROM airports WHERE is_hub),
m AS (
    SELECT year, airline_id, passengers,
           (origin_airport_id IN (SELECT airport_id FROM hubs) OR dest_airport_id IN (SELECT airport_id FROM hubs)) AS hub
    FROM domestic_market
),
a AS (
    SELECT year, airline_id, COALESCE(SUM(passengers), 0) AS p,
           COALESCE(SUM(CASE WHEN hub THEN passengers END), 0) AS hp
    FROM m GROUP BY year, airline_id
)
SELECT year, airline_id, CAST(p AS BIGINT) AS passengers, CAST(hp AS BIGINT) AS hub_passengers,
       CAST(100.0 * hp / NULLIF(p, 0) AS DOUBLE) AS hub_pct
FROM a
