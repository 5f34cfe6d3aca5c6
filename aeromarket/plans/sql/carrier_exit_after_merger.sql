WITH lines AS (
  SELECT *, 4 * year + quarter AS q FROM domestic_market
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND quarter BETWEEN 1 AND 4
), requests AS (
  SELECT *, 4 * start_year + start_quarter AS s, 4 * end_year + end_quarter AS e FROM merger_proposals
), routes AS (
  SELECT r.proposal_id, l.origin, l.dest, r.e, max(l.q) AS last,
    count(*) FILTER (l.q BETWEEN r.s AND r.e) AS period_lines,
    coalesce(sum(l.passengers) FILTER (l.q BETWEEN r.s AND r.e), 0) AS period_passengers
  FROM requests r JOIN lines l
    ON l.class = r.service_class AND (l.unique_carrier_name = r.acquirer_name OR l.unique_carrier_name = r.target_name)
  GROUP BY ALL
)
SELECT proposal_id, origin, dest, CAST((last - 1) // 4 AS INTEGER) AS last_year,
  CAST((last - 1) % 4 + 1 AS INTEGER) AS last_quarter, CAST(period_passengers AS BIGINT) AS period_passengers
FROM routes
WHERE period_lines > 0 AND last BETWEEN e AND e + 3 AND last < (SELECT max(q) FROM lines)
