WITH v AS (
    SELECT origin, dest,
           CASE WHEN unique_carrier_name = 'Zephyr Air Lines' THEN 'Bluefin Airways' ELSE unique_carrier_name END
               AS merged_airline,
           SUM(passengers) AS tot
    FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
    GROUP BY ALL
),
s AS (
    SELECT origin, dest, CAST(100.0 * tot AS DOUBLE) / NULLIF(SUM(tot) OVER (PARTITION BY origin, dest), 0) AS share
    FROM v
)
SELECT origin, dest, CAST(SUM(share * share) AS DOUBLE) AS post_hhi
FROM s
GROUP BY origin, dest
HAVING SUM(share * share) IS NOT NULL
