WITH ends AS (
    SELECT origin_airport_id AS airport_id, origin AS airport_code, origin_city_name AS city_name,
           airline_id, unique_carrier_name AS carrier_name, passengers
    FROM domestic_market WHERE year = 2019
    UNION ALL
    SELECT dest_airport_id, dest, dest_city_name, airline_id, unique_carrier_name, passengers
    FROM domestic_market WHERE year = 2019
)
SELECT airport_id, airport_code, city_name, airline_id, carrier_name,
       CAST(SUM(passengers) AS BIGINT) AS total_passengers
FROM ends
WHERE airport_code = 'HBA'
GROUP BY airport_id, airport_code, city_name, airline_id, carrier_name
ORDER BY total_passengers DESC
