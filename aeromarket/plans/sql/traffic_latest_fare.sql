WITH traffic AS (
  SELECT year, ((month + 2) // 3)::INT AS quarter, airline_id, origin_airport_id, dest_airport_id,
    coalesce(sum(passengers), 0)::BIGINT AS passengers
  FROM domestic_market WHERE class = 'F' AND month BETWEEN 1 AND 12 GROUP BY ALL
), fares AS (
  SELECT year, quarter, airline_id, origin_airport_id, dest_airport_id, sum(fare_cents * passengers) / sum(passengers) AS mean_fare
  FROM fare_survey WHERE quarter BETWEEN 1 AND 4 AND fare_cents > 0 AND passengers > 0 GROUP BY ALL
)
SELECT t.year, t.quarter, t.airline_id, t.origin_airport_id, t.dest_airport_id, t.passengers, f.mean_fare, f.year AS fare_year, f.quarter AS fare_quarter
FROM (SELECT *, year * 4 + quarter AS q FROM traffic) t
ASOF LEFT JOIN (SELECT *, year * 4 + quarter AS q FROM fares) f
  ON t.airline_id = f.airline_id AND t.origin_airport_id = f.origin_airport_id AND t.dest_airport_id = f.dest_airport_id AND t.q >= f.q
