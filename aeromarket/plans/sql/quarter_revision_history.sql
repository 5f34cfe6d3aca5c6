WITH lines AS (
  SELECT DISTINCT * REPLACE (CAST((month + 2) // 3 AS INTEGER) AS quarter), quarter AS reported_quarter,
    CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
  FROM domestic_market WHERE class = 'F' AND month BETWEEN 1 AND 12
), months AS (
  SELECT DISTINCT year, quarter, load_month FROM lines
), stated AS ( -- the whole table as it stood at the end of every load month
  SELECT m.year, m.quarter, m.load_month, l.passengers,
    rank() OVER (
      PARTITION BY m.load_month, l.year, l.month, l.airline_id, l.origin_airport_id, l.dest_airport_id
      ORDER BY l.loaded_at DESC, l.batch_id DESC) AS age
  FROM months m JOIN lines l ON l.year = m.year AND l.quarter = m.quarter AND l.load_month <= m.load_month
), totals AS (
  SELECT year, quarter, load_month, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS stated_passengers
  FROM stated WHERE age = 1 GROUP BY ALL
)
SELECT *, stated_passengers - coalesce(lag(stated_passengers) OVER (
  PARTITION BY year, quarter ORDER BY load_month), 0) AS change
FROM totals
