WITH lines AS (
    SELECT p.proposal_id, p.acquirer_name, p.target_name, p.hhi_level, p.delta_level,
           m.origin, m.dest, m.unique_carrier_name AS name, m.passengers
    FROM merger_proposals AS p
    JOIN domestic_market AS m
      ON m.class = p.service_class
     AND m.year * 4 + m.quarter BETWEEN p.start_year * 4 + p.start_quarter AND p.end_year * 4 + p.end_quarter
),
a AS (SELECT DISTINCT proposal_id, origin, dest FROM lines WHERE name = acquirer_name),
b AS (SELECT DISTINCT proposal_id, origin, dest FROM lines WHERE name = target_name),
shared AS (
    SELECT a.proposal_id, a.origin, a.dest FROM a JOIN b
    ON a.proposal_id = b.proposal_id AND a.origin = b.origin AND a.dest = b.dest
),
pre_v AS (
    SELECT proposal_id, origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM lines GROUP BY proposal_id, origin, dest, name
),
post_v AS (
    SELECT proposal_id, origin, dest, CAST(SUM(passengers) AS HUGEINT) AS v
    FROM lines GROUP BY proposal_id, origin, dest, CASE WHEN name = target_name THEN acquirer_name ELSE name END
),
pre AS (SELECT proposal_id, origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h FROM pre_v GROUP BY ALL),
post AS (SELECT proposal_id, origin, dest, (20000 * SUM(v * v) + SUM(v) * SUM(v)) // NULLIF(2 * SUM(v) * SUM(v), 0) AS h FROM post_v GROUP BY ALL)
SELECT s.proposal_id, s.origin, s.dest, CAST(pre.h AS BIGINT) AS pre_hhi, CAST(post.h AS BIGINT) AS post_hhi,
       CAST(post.h - pre.h AS BIGINT) AS delta_hhi,
       COALESCE(post.h > p.hhi_level AND post.h - pre.h > p.delta_level, FALSE) AS above
FROM shared AS s
JOIN merger_proposals AS p ON p.proposal_id = s.proposal_id
LEFT JOIN pre ON pre.proposal_id = s.proposal_id AND pre.origin = s.origin AND pre.dest = s.dest
LEFT JOIN post ON post.proposal_id = s.proposal_id AND post.origin = s.origin AND post.dest = s.dest
