WITH scoped AS (
    SELECT * FROM domestic_market WHERE class = 'F' AND year IS NOT NULL AND quarter IS NOT NULL
),
a AS (SELECT DISTINCT year, quarter, origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT year, quarter, origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (
    SELECT a.* FROM a JOIN b
    ON a.year = b.year AND a.quarter = b.quarter AND a.origin = b.origin AND a.dest = b.dest
),
v AS (
    SELECT year, quarter, origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY year, quarter, origin, dest, unique_carrier_name
),
h AS (SELECT year, quarter, origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h FROM v GROUP BY ALL),
c AS (SELECT s.year, s.quarter, h.h FROM shared AS s LEFT JOIN h USING (year, quarter, origin, dest))
SELECT year, quarter, CAST(COUNT(*) AS BIGINT) AS shared_routes,
       CAST((200 * SUM(h) + COUNT(h)) // NULLIF(2 * COUNT(h), 0) AS DOUBLE) / 100 AS avg_hhi,
       CAST(COUNT(CASE WHEN h > 2500 THEN 1 END) AS BIGINT) AS routes_above_2500
FROM c
GROUP BY year, quarter
