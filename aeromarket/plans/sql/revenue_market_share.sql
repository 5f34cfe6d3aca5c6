WITH fares AS (
  SELECT year, origin_airport_id, dest_airport_id, airline_id,
    sum(fare_cents * passengers) / sum(passengers) AS mean_fare
  FROM fare_survey WHERE fare_cents > 0 AND passengers > 0 GROUP BY ALL
), traffic AS (
  SELECT year, origin_airport_id, dest_airport_id, airline_id,
    CAST(coalesce(sum(passengers), 0) AS BIGINT) AS passengers
  FROM domestic_market WHERE class = 'F' GROUP BY ALL
), earned AS (
  SELECT traffic.*, mean_fare, CASE WHEN passengers = 0 THEN 0 ELSE passengers * mean_fare END AS revenue
  FROM traffic LEFT JOIN fares USING (year, origin_airport_id, dest_airport_id, airline_id)
), routes AS (
  SELECT year, origin_airport_id, dest_airport_id, sum(revenue) AS total
  FROM earned GROUP BY ALL HAVING count(*) = count(revenue) AND sum(revenue) > 0
)
SELECT year, origin_airport_id, dest_airport_id, airline_id, passengers, mean_fare, revenue,
  100 * revenue / total AS revenue_share
FROM earned LEFT JOIN routes USING (year, origin_airport_id, dest_airport_id)
