WITH scoped AS (
    SELECT * FROM domestic_market WHERE class = 'F' AND year IS NOT NULL AND quarter IS NOT NULL
),
a AS (SELECT DISTINCT year, quarter, origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT year, quarter, origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines'),
shared AS (
    SELECT a.* FROM a JOIN b
    ON a.year = b.year AND a.quarter = b.quarter AND a.origin = b.origin AND a.dest = b.dest
),
pre_v AS (
    SELECT year, quarter, origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped GROUP BY year, quarter, origin, dest, unique_carrier_name
),
post_v AS (
    SELECT year, quarter, origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM scoped
    GROUP BY year, quarter, origin, dest,
             CASE WHEN unique_carrier_name = 'Zephyr Air Lines' THEN 'Bluefin Airways' ELSE unique_carrier_name END
),
pre AS (SELECT year, quarter, origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h FROM pre_v GROUP BY ALL),
post AS (SELECT year, quarter, origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h FROM post_v GROUP BY ALL),
c AS (
    SELECT s.year, s.quarter, pre.h AS pre_hhi, post.h AS post_hhi, post.h - pre.h AS delta_hhi
    FROM shared AS s
    LEFT JOIN pre USING (year, quarter, origin, dest)
    LEFT JOIN post USING (year, quarter, origin, dest)
)
SELECT year, quarter, CAST(COUNT(*) AS BIGINT) AS shared_routes,
       CAST((200 * SUM(pre_hhi) + COUNT(pre_hhi)) // NULLIF(2 * COUNT(pre_hhi), 0) AS DOUBLE) / 100 AS avg_pre_hhi,
       CAST((200 * SUM(post_hhi) + COUNT(post_hhi)) // NULLIF(2 * COUNT(post_hhi), 0) AS DOUBLE) / 100 AS avg_post_hhi,
       CAST((200 * SUM(delta_hhi) + COUNT(delta_hhi)) // NULLIF(2 * COUNT(delta_hhi), 0) AS DOUBLE) / 100 AS avg_delta_hhi,
       CAST(COUNT(CASE WHEN post_hhi > 2500 AND delta_hhi > 200 THEN 1 END) AS BIGINT) AS flagged
FROM c
GROUP BY year, quarter
