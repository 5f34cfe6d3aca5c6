WITH l AS (
    SELECT *, CAST(FLOOR(EXTRACT(EPOCH FROM (loaded_at - (make_date(year, month, 1) + INTERVAL 1 MONTH))) / 86400) AS INTEGER) AS days_late
    FROM domestic_market
)
SELECT airline_id, year, month, CAST(COUNT(*) AS BIGINT) AS late_rows,
       CAST(COALESCE(SUM(passengers), 0) AS BIGINT) AS late_passengers, MAX(days_late) AS max_days_late,
       CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches
FROM l WHERE days_late > 180 GROUP BY airline_id, year, month
