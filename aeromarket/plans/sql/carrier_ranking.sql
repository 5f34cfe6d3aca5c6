WITH g AS (
    SELECT unique_carrier AS carrier_code, unique_carrier_name AS carrier_name, SUM(passengers) AS s
    FROM domestic_market
    WHERE year = 2019 AND quarter IN (1, 2, 3) AND class = 'F'
    GROUP BY unique_carrier, unique_carrier_name
)
SELECT carrier_code, carrier_name, CAST(s AS BIGINT) AS originating_passengers,
       CAST(1 + (SELECT COUNT(*) FROM g AS h
                 WHERE h.s > g.s OR (g.s IS NULL AND h.s IS NOT NULL)) AS INTEGER) AS passenger_rank
FROM g
ORDER BY s DESC NULLS LAST, carrier_code NULLS FIRST, carrier_name NULLS FIRST
LIMIT 10
