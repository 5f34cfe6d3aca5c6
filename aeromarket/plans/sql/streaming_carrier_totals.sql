SELECT year, quarter, airline_id,
       CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS passengers,
       CAST(COUNT(*) AS BIGINT) AS lines,
       MAX(loaded_at) AS last_loaded_at
FROM domestic_market
WHERE class = 'F' AND quarter IS NOT NULL
GROUP BY year, quarter, airline_id
