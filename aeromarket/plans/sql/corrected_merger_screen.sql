WITH latest_load AS (
    SELECT year, month, airline_id, origin_airport_id, dest_airport_id, class, MAX(loaded_at) AS loaded_at
    FROM domestic_market
    GROUP BY year, month, airline_id, origin_airport_id, dest_airport_id, class
),
winner AS (
    SELECT l.year, l.month, l.airline_id, l.origin_airport_id, l.dest_airport_id, l.class,
           MAX(d.batch_id) AS batch_id
    FROM latest_load AS l
    JOIN domestic_market AS d
      ON d.year = l.year AND d.month IS NOT DISTINCT FROM l.month AND d.airline_id = l.airline_id
     AND d.origin_airport_id = l.origin_airport_id AND d.dest_airport_id = l.dest_airport_id
     AND d.class IS NOT DISTINCT FROM l.class AND d.loaded_at = l.loaded_at
    GROUP BY l.year, l.month, l.airline_id, l.origin_airport_id, l.dest_airport_id, l.class
),
snapshot AS (
SELECT DISTINCT d.*
FROM domestic_market AS d
JOIN winner AS w
  ON d.year = w.year AND d.month IS NOT DISTINCT FROM w.month AND d.airline_id = w.airline_id
 AND d.origin_airport_id = w.origin_airport_id AND d.dest_airport_id = w.dest_airport_id
 AND d.class IS NOT DISTINCT FROM w.class AND d.batch_id = w.batch_id
),
scoped AS (
    SELECT * FROM snapshot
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
),
c AS (
    SELECT pre.h AS pre_hhi, post.h AS post_hhi, post.h - pre.h AS delta_hhi
    FROM shared AS s
    LEFT JOIN pre ON pre.origin = s.origin AND pre.dest = s.dest
    LEFT JOIN post ON post.origin = s.origin AND post.dest = s.dest
),
agg AS (
    SELECT COUNT(*) AS n,
           SUM(pre_hhi) AS s_pre, COUNT(pre_hhi) AS n_pre,
           SUM(post_hhi) AS s_post, COUNT(post_hhi) AS n_post,
           SUM(delta_hhi) AS s_delta, COUNT(delta_hhi) AS n_delta,
           SUM(CASE WHEN post_hhi > 2500 AND delta_hhi > 200 THEN 1 END) AS illegal
    FROM c
)
SELECT CAST(n AS BIGINT) AS total_overlapping_markets,
       CAST((200 * s_pre + n_pre) // NULLIF(2 * n_pre, 0) AS DOUBLE) / 100 AS avg_pre_merger_hhi,
       CAST((200 * s_post + n_post) // NULLIF(2 * n_post, 0) AS DOUBLE) / 100 AS avg_post_merger_hhi,
       CAST((200 * s_delta + n_delta) // NULLIF(2 * n_delta, 0) AS DOUBLE) / 100 AS avg_delta_hhi,
       CAST(illegal AS BIGINT) AS presumptively_illegal,
       CAST((20000 * CAST(illegal AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS pct_presumptively_illegal
FROM agg
