WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
),
a AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (SELECT a.origin, a.dest FROM a JOIN b ON a.origin = b.origin AND a.dest = b.dest),
pre_v AS (
    SELECT origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY origin, dest, unique_carrier_name
),
post_v AS (
    SELECT origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped
    GROUP BY origin, dest,
             CASE WHEN unique_carrier_name = 'Zephyr Air Lines' THEN 'Bluefin Airways' ELSE unique_carrier_name END
),
pre AS (
    SELECT origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h
    FROM pre_v GROUP BY origin, dest
),
post AS (
    SELECT origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h
    FROM post_v GROUP BY origin, dest
)
SELECT s.origin, s.dest, CAST(pre.h AS BIGINT) AS pre_hhi, CAST(post.h AS BIGINT) AS post_hhi,
       CAST(post.h - pre.h AS BIGINT) AS delta_hhi
FROM shared AS s
LEFT JOIN pre ON pre.origin = s.origin AND pre.dest = s.dest
LEFT JOIN post ON post.origin = s.origin AND post.dest = s.dest
