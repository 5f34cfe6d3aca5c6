WITH g AS (
    SELECT CASE WHEN unique_carrier_name = 'Zephyr Air Lines' THEN 'Bluefin Airways' ELSE unique_carrier_name END AS carrier_name,
           SUM(passengers) AS s
    FROM domestic_market WHERE year = 2022 AND class = 'F' GROUP BY 1
)
SELECT carrier_name, CAST(s AS BIGINT) AS passengers,
       CAST(1 + (SELECT COUNT(*) FROM g AS h WHERE h.s > g.s OR (g.s IS NULL AND h.s IS NOT NULL)) AS INTEGER) AS rank
FROM g ORDER BY s DESC NULLS LAST, carrier_name NULLS FIRST LIMIT 10
