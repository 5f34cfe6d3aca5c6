WITH v AS (
    SELECT origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
      AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY origin, dest, unique_carrier_name
),
r AS (
    SELECT SUM(v) AS t, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h
    FROM v GROUP BY origin, dest
)
SELECT CASE WHEN h IS NULL THEN 'undefined' WHEN h < 1500 THEN 'unconcentrated' WHEN h <= 2500 THEN 'moderate' ELSE 'high' END AS band,
       CAST(COUNT(*) AS BIGINT) AS routes, CAST(COALESCE(SUM(t), 0) AS BIGINT) AS passengers
FROM r GROUP BY 1
