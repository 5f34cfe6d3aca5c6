WITH a AS (SELECT year, airline_id, SUM(passengers) AS p FROM domestic_market WHERE class = 'F' GROUP BY ALL),
y AS (SELECT year, SUM(p) AS t, SUM(CAST(p AS DOUBLE) * p) AS ss FROM a GROUP BY year)
SELECT a.year, a.airline_id, CAST(a.p AS BIGINT) AS passengers,
       CAST(100.0 * a.p / NULLIF(y.t, 0) AS DOUBLE) AS share,
       CAST(CASE WHEN y.t <> 0 THEN 10000.0 * y.ss / (CAST(y.t AS DOUBLE) * y.t) END AS DOUBLE) AS national_hhi
FROM a JOIN y ON y.year = a.year
