SELECT m.year,
       CAST((m.month + 2) // 3 AS INTEGER) AS quarter,
       m.month,
       upper(trim(m.class)) AS class,
       m.airline_id,
       m.unique_carrier,
       COALESCE(c.carrier_name, trim(m.unique_carrier_name)) AS unique_carrier_name,
       m.origin_airport_id,
       COALESCE(m.origin, o.code) AS origin,
       COALESCE(o.city_name, trim(m.origin_city_name)) AS origin_city_name,
       m.dest_airport_id,
       COALESCE(m.dest, d.code) AS dest,
       COALESCE(d.city_name, trim(m.dest_city_name)) AS dest_city_name,
       m.passengers, m.freight, m.mail, m.distance, m.batch_id, m.loaded_at
FROM domestic_market AS m
LEFT JOIN carriers AS c ON c.airline_id = m.airline_id
LEFT JOIN airports AS o ON o.airport_id = m.origin_airport_id
LEFT JOIN airports AS d ON d.airport_id = m.dest_airport_id
