WITH q AS (
    SELECT *, year * 4 + quarter - 1 AS q FROM domestic_market WHERE class = 'F' AND quarter IS NOT NULL
),
l AS (SELECT MAX(q) AS last_q FROM q),
p AS (
    SELECT airline_id, origin_airport_id, dest_airport_id, q.q, l.last_q, COALESCE(SUM(passengers), 0) AS p
    FROM q, l WHERE q.q > l.last_q - 8 GROUP BY ALL
),
a AS (
    SELECT airline_id, origin_airport_id, dest_airport_id, last_q,
           SUM(CASE WHEN last_q - q < 4 THEN p ELSE 0 END) AS last_4q,
           SUM(CASE WHEN last_q - q >= 4 THEN p ELSE 0 END) AS prior_4q,
           SUM(CASE WHEN last_q - q = 3 THEN p ELSE 0 END) AS sq,
           COUNT(CASE WHEN last_q - q >= 4 THEN 1 END) AS prior_quarters
    FROM p GROUP BY ALL
)
SELECT airline_id, origin_airport_id, dest_airport_id,
       CAST((last_q + 1) // 4 AS INTEGER) AS year, CAST((last_q + 1) % 4 + 1 AS INTEGER) AS quarter,
       CAST(ROUND(CASE WHEN prior_quarters = 4 AND prior_4q > 0 THEN sq * (CAST(last_4q AS DOUBLE) / prior_4q) ELSE CAST(last_4q AS DOUBLE) / 4 END) AS BIGINT)
           AS forecast_passengers,
       CAST(last_4q AS BIGINT) AS last_4q, CAST(prior_4q AS BIGINT) AS prior_4q
FROM a
