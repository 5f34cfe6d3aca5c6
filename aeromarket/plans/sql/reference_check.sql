WITH ends AS (
    SELECT origin_airport_id AS airport_id FROM domestic_market
    UNION ALL
    SELECT dest_airport_id FROM domestic_market
)
SELECT 'unknown_airline' AS "check", CAST(airline_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS failures
FROM domestic_market WHERE airline_id NOT IN (SELECT airline_id FROM carriers) GROUP BY airline_id
UNION ALL
SELECT 'unknown_airport', CAST(airport_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM ends WHERE airport_id NOT IN (SELECT airport_id FROM airports) GROUP BY airport_id
UNION ALL
SELECT 'unknown_batch', CAST(batch_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM domestic_market WHERE batch_id NOT IN (SELECT batch_id FROM load_batches) GROUP BY batch_id
UNION ALL
SELECT 'inactive_carrier', CAST(m.airline_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM domestic_market AS m JOIN carriers AS c ON c.airline_id = m.airline_id
WHERE m.year < c.first_year OR (c.last_year IS NOT NULL AND m.year > c.last_year)
GROUP BY m.airline_id
