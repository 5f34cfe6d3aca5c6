WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
      AND origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier_name IS NOT NULL
),
v AS (
    SELECT origin, dest, unique_carrier_name AS name, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY origin, dest, unique_carrier_name
),
r AS (SELECT origin, dest, SUM(v) AS t, SUM(v * v) AS ss FROM v GROUP BY origin, dest),
p AS (
    SELECT x.name AS carrier_a, y.name AS carrier_b, r.t, r.ss,
           COALESCE(x.v, 0) AS va, COALESCE(y.v, 0) AS vb
    FROM v AS x JOIN v AS y ON x.origin = y.origin AND x.dest = y.dest AND x.name < y.name
    JOIN r ON r.origin = x.origin AND r.dest = x.dest
),
h AS (
    SELECT carrier_a, carrier_b,
           (20000 * ss + t * t) // NULLIF(2 * t * t, 0) AS pre_hhi,
           (20000 * (ss - va * va - vb * vb + (va + vb) * (va + vb)) + t * t) // NULLIF(2 * t * t, 0) AS post_hhi
    FROM p
)
SELECT carrier_a, carrier_b, CAST(COUNT(*) AS BIGINT) AS shared_routes,
       CAST((200 * SUM(pre_hhi) + COUNT(pre_hhi)) // NULLIF(2 * COUNT(pre_hhi), 0) AS DOUBLE) / 100 AS avg_pre_hhi,
       CAST((200 * SUM(post_hhi) + COUNT(post_hhi)) // NULLIF(2 * COUNT(post_hhi), 0) AS DOUBLE) / 100 AS avg_post_hhi,
       CAST((200 * SUM(post_hhi - pre_hhi) + COUNT(post_hhi - pre_hhi)) // NULLIF(2 * COUNT(post_hhi - pre_hhi), 0) AS DOUBLE) / 100
           AS avg_delta_hhi,
       CAST(COUNT(CASE WHEN post_hhi > 2500 AND post_hhi - pre_hhi > 200 THEN 1 END) AS BIGINT) AS flagged_routes
FROM h
GROUP BY carrier_a, carrier_b
