WITH loaded AS (
    SELECT batch_id, COUNT(*) AS lines, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market
    GROUP BY batch_id
)
SELECT l.batch_id,
       CAST(l.lines AS BIGINT) AS lines,
       CAST(l.passengers AS BIGINT) AS passengers,
       COALESCE(b.declared_rows = l.lines, FALSE) AS rows_ok,
       COALESCE(b.declared_passengers = l.passengers, FALSE) AS passengers_ok
FROM loaded AS l
JOIN load_batches AS b ON b.batch_id = l.batch_id
