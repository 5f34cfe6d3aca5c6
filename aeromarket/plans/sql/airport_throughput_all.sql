WITH ends AS (
    SELECT year, origin_airport_id AS airport_id, airline_id, passengers AS dep, NULL::BIGINT AS arr FROM domestic_market
    UNION ALL
    SELECT year, dest_airport_id, airline_id, NULL::BIGINT, passengers FROM domestic_market
)
SELECT year, airport_id, airline_id,
       CAST(COALESCE(SUM(dep), 0) AS BIGINT) AS departing, CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS arriving,
       CAST(COALESCE(SUM(dep), 0) + COALESCE(SUM(arr), 0) AS BIGINT) AS total
FROM ends GROUP BY year, airport_id, airline_id
