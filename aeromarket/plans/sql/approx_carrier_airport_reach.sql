WITH e AS (
    SELECT year, airline_id, origin_airport_id AS a FROM domestic_market
    UNION ALL
    SELECT year, airline_id, dest_airport_id FROM domestic_market
)
SELECT e.year, e.airline_id, CAST(COUNT(DISTINCT a) AS BIGINT) AS airports, CAST(MAX(l.lines) AS BIGINT) AS lines
FROM e JOIN (SELECT year, airline_id, COUNT(*) AS lines FROM domestic_market GROUP BY ALL) AS l
  ON l.year = e.year AND l.airline_id = e.airline_id
GROUP BY e.year, e.airline_id
