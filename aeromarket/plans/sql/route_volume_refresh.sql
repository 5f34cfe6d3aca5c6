SELECT year, quarter, origin_airport_id, dest_airport_id, airline_id, class,
       CAST(SUM(passengers) AS BIGINT) AS passengers,
       CAST(COUNT(*) AS BIGINT) AS lines,
       arg_max(batch_id, (loaded_at, batch_id)) AS last_batch_id
FROM domestic_market
WHERE batch_id IN (SELECT batch_id FROM load_batches)
GROUP BY year, quarter, origin_airport_id, dest_airport_id, airline_id, class
