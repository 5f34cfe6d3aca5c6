WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
),
a AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (SELECT a.origin, a.dest FROM a JOIN b ON a.origin = b.origin AND a.dest = b.dest),
v AS (
    SELECT origin, dest, unique_carrier_name, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY origin, dest, unique_carrier_name
),
r AS (SELECT origin, dest, SUM(v) AS t, SUM(v * v) AS ss FROM v GROUP BY origin, dest),
h AS (
    SELECT (20000 * r.ss + r.t * r.t) // NULLIF(2 * r.t * r.t, 0) AS hhi
    FROM shared AS s LEFT JOIN r ON r.origin = s.origin AND r.dest = s.dest
)
SELECT CAST(COUNT(*) AS BIGINT) AS num_markets,
       CAST(COUNT(CASE WHEN hhi > 2500 THEN 1 END) AS BIGINT) AS num_markets_above_level,
       CAST((20000 * CAST(COUNT(CASE WHEN hhi > 2500 THEN 1 END) AS HUGEINT) + COUNT(*))
            // NULLIF(2 * COUNT(*), 0) AS DOUBLE) / 100 AS pct_above_level
FROM h
