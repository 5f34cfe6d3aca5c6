WITH requests AS (
  SELECT proposal_id, acquirer_name, target_name, start_year * 4 + start_quarter AS s, end_year * 4 + end_quarter AS e
  FROM merger_proposals
  WHERE service_class = 'F' AND acquirer_name <> target_name
    AND acquirer_name IN (SELECT carrier_name FROM carriers) AND target_name IN (SELECT carrier_name FROM carriers)
), samples AS (
  SELECT f.*, year * 4 + quarter AS q, carrier_name FROM fare_survey f LEFT JOIN carriers USING (airline_id)
  WHERE fare_cents > 0 AND f.passengers > 0
), fares AS (
  SELECT proposal_id, origin_airport_id, dest_airport_id,
    sum(fare_cents * passengers) FILTER (q BETWEEN s AND e) / sum(passengers) FILTER (q BETWEEN s AND e) AS before,
    sum(fare_cents * passengers) FILTER (q BETWEEN e + 1 AND e + 4) / sum(passengers) FILTER (q BETWEEN e + 1 AND e + 4) AS after,
    count(*) FILTER (q BETWEEN s AND e AND carrier_name = acquirer_name) AS acquirer_before,
    count(*) FILTER (q BETWEEN s AND e AND carrier_name = target_name) AS target_before,
    count(*) FILTER (carrier_name IN (acquirer_name, target_name)) AS seen
  FROM requests JOIN samples ON q BETWEEN s AND e + 4 AND s <= e
  GROUP BY ALL
), traffic AS (
  SELECT proposal_id, origin_airport_id, dest_airport_id, sum(passengers) AS t, max(distance) AS miles
  FROM requests JOIN domestic_market ON year * 4 + quarter BETWEEN s AND e
  WHERE class = 'F' GROUP BY ALL
), routes AS (
  SELECT proposal_id, origin_airport_id AS o, dest_airport_id AS d, 100 * (after / before - 1) AS change, ln(t) AS x, ln(miles) AS y,
    acquirer_before > 0 AND target_before > 0 AS affected, seen = 0 AS comparable
  FROM fares JOIN traffic USING (proposal_id, origin_airport_id, dest_airport_id)
  WHERE before IS NOT NULL AND after IS NOT NULL AND t > 0 AND miles > 0
), matched AS (
  SELECT a.proposal_id, a.change, c.change AS matched
  FROM (SELECT * FROM routes WHERE affected) a JOIN (SELECT * FROM routes WHERE comparable) c USING (proposal_id)
  QUALIFY row_number() OVER (PARTITION BY a.proposal_id, a.o, a.d ORDER BY (a.x - c.x) ** 2 + (a.y - c.y) ** 2, c.o, c.d) = 1
)
SELECT proposal_id, count(*) AS routes, avg(change) AS affected_change, avg(matched) AS matched_change, avg(change) - avg(matched) AS effect
FROM matched GROUP BY proposal_id
