WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
),
a AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (SELECT a.origin, a.dest FROM a JOIN b ON a.origin = b.origin AND a.dest = b.dest),
v AS (
    SELECT origin, dest, unique_carrier_name AS name, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY origin, dest, unique_carrier_name
),
r AS (
    SELECT origin, dest, SUM(v) AS t, SUM(v * v) AS ss,
           COALESCE(SUM(CASE WHEN name = 'Bluefin Airways' THEN v END), 0) AS va,
           COALESCE(SUM(CASE WHEN name = 'Zephyr Air Lines' THEN v END), 0) AS vb
    FROM v GROUP BY origin, dest
),
h AS (
    SELECT s.origin, s.dest, r.t, r.va, r.vb,
           (20000 * r.ss + r.t * r.t) // NULLIF(2 * r.t * r.t, 0) AS pre_hhi,
           (20000 * (r.ss - r.va * r.va - r.vb * r.vb + (r.va + r.vb) * (r.va + r.vb)) + r.t * r.t)
               // NULLIF(2 * r.t * r.t, 0) AS post_hhi
    FROM shared AS s JOIN r ON r.origin = s.origin AND r.dest = s.dest
)
SELECT origin, dest, CAST(t AS BIGINT) AS route_passengers, CAST(va AS BIGINT) AS passengers_a,
       CAST(vb AS BIGINT) AS passengers_b, CAST(pre_hhi AS BIGINT) AS pre_hhi, CAST(post_hhi AS BIGINT) AS post_hhi
FROM h
WHERE post_hhi > 2500 AND post_hhi - pre_hhi > 200
