SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS passengers,
       CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(COUNT(*) FILTER (WHERE (year(loaded_at) * 12 + month(loaded_at)) - (year * 12 + month) >= 12) AS BIGINT) AS late_lines
FROM domestic_market
GROUP BY 1
