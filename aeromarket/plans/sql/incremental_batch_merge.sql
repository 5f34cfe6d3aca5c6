SELECT b.batch_id,
       b.loaded_at,
       CAST(COUNT(m.batch_id) AS BIGINT) AS loaded_rows,
       CAST(COALESCE(SUM(m.passengers), 0) AS BIGINT) AS loaded_passengers
FROM load_batches AS b
LEFT JOIN domestic_market AS m ON m.batch_id = b.batch_id
GROUP BY b.batch_id, b.loaded_at
