WITH v AS (
    SELECT origin, dest, unique_carrier_name AS airline, SUM(passengers) AS p
    FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
      AND origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier_name IS NOT NULL
    GROUP BY ALL
)
SELECT origin, dest, MIN(airline) AS airline, CAST(MIN(p) AS BIGINT) AS passengers
FROM v GROUP BY origin, dest HAVING COUNT(*) = 1
