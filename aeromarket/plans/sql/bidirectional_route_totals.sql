SELECT year, LEAST(origin_airport_id, dest_airport_id) AS airport_lo, GREATEST(origin_airport_id, dest_airport_id) AS airport_hi,
       CAST(COALESCE(SUM(CASE WHEN origin_airport_id <= dest_airport_id THEN passengers END), 0) AS BIGINT) AS lo_to_hi,
       CAST(COALESCE(SUM(CASE WHEN origin_airport_id > dest_airport_id THEN passengers END), 0) AS BIGINT) AS hi_to_lo,
       CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS total
FROM domestic_market WHERE class = 'F'
GROUP BY ALL
