SELECT origin_airport_id, origin AS origin_airport_code, origin_city_name, airline_id, unique_carrier_name,
       CAST(SUM(passengers) AS BIGINT) AS total_departing_passengers
FROM domestic_market
GROUP BY origin_airport_id, origin, origin_city_name, airline_id, unique_carrier_name
ORDER BY origin_airport_id, airline_id
