WITH v AS (
    SELECT origin, dest, unique_carrier_name AS airline, SUM(passengers) AS v
    FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
      AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
    HAVING SUM(passengers) IS NOT NULL
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY origin, dest ORDER BY v DESC, airline NULLS FIRST) AS pos,
             SUM(v) OVER (PARTITION BY origin, dest) AS t FROM v)
SELECT origin, dest, MAX(CASE WHEN pos = 1 THEN airline END) AS leader,
       CAST(100.0 * MAX(CASE WHEN pos = 1 THEN v END) / MAX(t) AS DOUBLE) AS leader_share,
       CAST(100.0 * COALESCE(MAX(CASE WHEN pos = 2 THEN v END), 0) / MAX(t) AS DOUBLE) AS runner_up_share
FROM r GROUP BY origin, dest HAVING MAX(t) > 0
