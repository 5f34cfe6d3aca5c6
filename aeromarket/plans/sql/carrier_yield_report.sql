WITH fares AS (
  SELECT year, airline_id, origin_airport_id, dest_airport_id, sum(fare_cents * passengers) / sum(passengers) AS f
  FROM fare_survey WHERE fare_cents > 0 AND passengers > 0 GROUP BY ALL
), lines AS (
  SELECT m.*, f FROM domestic_market m LEFT JOIN fares USING (year, airline_id, origin_airport_id, dest_airport_id)
  WHERE class = 'F' AND passengers IS NOT NULL AND distance IS NOT NULL
)
SELECT year, airline_id, CAST(sum(passengers) AS BIGINT) AS passengers,
  100 * coalesce(sum(passengers) FILTER (f IS NOT NULL), 0) / nullif(sum(passengers), 0) AS covered_pct,
  sum(passengers * f) / nullif(sum(passengers * distance) FILTER (f IS NOT NULL), 0) AS yield_cents
FROM lines GROUP BY year, airline_id
