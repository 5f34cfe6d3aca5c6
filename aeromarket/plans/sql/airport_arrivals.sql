SELECT dest_airport_id AS destination_airport_id, dest AS destination_airport_code,
       dest_city_name AS destination_city_name, airline_id, unique_carrier_name,
       CAST(SUM(passengers) AS BIGINT) AS total_arriving_passengers
FROM domestic_market
GROUP BY dest_airport_id, dest, dest_city_name, airline_id, unique_carrier_name
ORDER BY destination_airport_id, airline_id
