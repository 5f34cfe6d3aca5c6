WITH g AS (
    SELECT year, unique_carrier AS carrier_code, unique_carrier_name AS carrier_name, SUM(passengers) AS s
    FROM domestic_market WHERE class = 'F' GROUP BY ALL
),
r AS (
    SELECT *, 1 + (SELECT COUNT(*) FROM g AS h WHERE h.year = g.year AND (h.s > g.s OR (g.s IS NULL AND h.s IS NOT NULL))) AS rk,
           ROW_NUMBER() OVER (PARTITION BY year ORDER BY s DESC NULLS LAST, carrier_code NULLS FIRST, carrier_name NULLS FIRST) AS pos
    FROM g
)
SELECT year, carrier_code, carrier_name, CAST(s AS BIGINT) AS passengers, CAST(rk AS INTEGER) AS rank
FROM r WHERE pos <= 10
