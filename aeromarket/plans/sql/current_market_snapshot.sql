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
)
SELECT DISTINCT d.*
FROM domestic_market AS d
JOIN winner AS w
  ON d.year = w.year AND d.month IS NOT DISTINCT FROM w.month AND d.airline_id = w.airline_id
 AND d.origin_airport_id = w.origin_airport_id AND d.dest_airport_id = w.dest_airport_id
 AND d.class IS NOT DISTINCT FROM w.class AND d.batch_id = w.batch_id
