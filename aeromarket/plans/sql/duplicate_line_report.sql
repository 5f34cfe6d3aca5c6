WITH g AS (SELECT batch_id, passengers, COUNT(*) AS k FROM domestic_market GROUP BY year, quarter, month, class, airline_id, unique_carrier, unique_carrier_name, origin_airport_id, origin, origin_city_name, dest_airport_id, dest, dest_city_name, passengers, freight, mail, distance, batch_id, loaded_at HAVING COUNT(*) > 1)
SELECT batch_id, CAST(SUM(k - 1) AS BIGINT) AS extra_lines,
       CAST(COALESCE(SUM((k - 1) * passengers), 0) AS BIGINT) AS extra_passengers
FROM g GROUP BY batch_id
