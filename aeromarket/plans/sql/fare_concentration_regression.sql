WITH volumes AS (
  SELECT year, origin_airport_id, dest_airport_id, airline_id, sum(passengers) AS v, max(distance) AS miles
  FROM domestic_market WHERE class = 'F' GROUP BY ALL
), routes AS (
  SELECT year, origin_airport_id, dest_airport_id, sum(v * v) / (sum(v) * sum(v)) AS h, ln(max(miles)) AS d
  FROM volumes GROUP BY ALL HAVING sum(v) > 0 AND max(miles) > 0
), fares AS (
  SELECT year, origin_airport_id, dest_airport_id, ln(sum(fare_cents * passengers) / sum(passengers)) AS y
  FROM fare_survey WHERE fare_cents > 0 AND passengers > 0 GROUP BY ALL
), points AS (
  SELECT * FROM routes JOIN fares USING (year, origin_airport_id, dest_airport_id)
), partial AS ( -- the part of h that distance doesn't explain, and the other way round
  SELECT p.*, h - regr_intercept_h - regr_slope_h * d AS h_only, d - regr_intercept_d - regr_slope_d * h AS d_only
  FROM points p JOIN (
    SELECT year, regr_intercept(h, d) AS regr_intercept_h, regr_slope(h, d) AS regr_slope_h,
      regr_intercept(d, h) AS regr_intercept_d, regr_slope(d, h) AS regr_slope_d
    FROM points GROUP BY year) USING (year)
), effects AS (
  SELECT year, count(*) AS routes, sum(h_only * y) / sum(h_only * h_only) AS b, sum(d_only * y) / sum(d_only * d_only) AS c
  FROM partial GROUP BY year
), fitted AS (
  SELECT e.*, avg(y - b * h - c * d) AS a FROM effects e JOIN points USING (year) GROUP BY ALL
)
SELECT year, routes, a AS intercept, b AS hhi_effect, c AS distance_effect,
  1 - sum((y - a - b * h - c * d) ** 2) / (var_pop(y) * count(*)) AS r_squared
FROM fitted JOIN points USING (year) GROUP BY ALL
