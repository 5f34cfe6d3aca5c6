WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
),
a AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (SELECT a.origin, a.dest FROM a JOIN b ON a.origin = b.origin AND a.dest = b.dest),
v AS (SELECT origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v FROM scoped GROUP BY origin, dest, unique_carrier_name),
t AS (SELECT origin, dest, v, SUM(v) OVER (PARTITION BY origin, dest) AS t FROM v),
s AS (SELECT origin, dest, (2000000 * v + t) // NULLIF(2 * t, 0) AS share_e4 FROM t),
h AS (SELECT origin, dest, (2 * SUM(share_e4 * share_e4) + 100000000) // 200000000 AS hhi FROM s GROUP BY origin, dest)
SELECT s.origin, s.dest, CAST(h.hhi AS BIGINT) AS hhi
FROM shared AS s LEFT JOIN h ON h.origin = s.origin AND h.dest = s.dest
ORDER BY hhi DESC NULLS LAST
