WITH a AS (
    SELECT origin_airport_id, dest_airport_id, month, COALESCE(SUM(passengers), 0) AS passengers
    FROM domestic_market WHERE class = 'F' AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT origin_airport_id, dest_airport_id, month, CAST(passengers AS BIGINT) AS passengers,
       CAST(passengers AS DOUBLE) / NULLIF(SUM(passengers) OVER (PARTITION BY origin_airport_id, dest_airport_id), 0) AS share
FROM a
