WITH fares AS (
  SELECT p.proposal_id, p.acquirer_name, p.target_name, f.origin_airport_id, f.dest_airport_id, c.carrier_name,
    sum(f.fare_cents * f.passengers) / sum(f.passengers) AS fare
  FROM merger_proposals p
  JOIN fare_survey f ON (f.year, f.quarter) BETWEEN (p.start_year, p.start_quarter) AND (p.end_year, p.end_quarter)
  JOIN carriers c USING (airline_id)
  WHERE p.service_class = 'F' AND p.acquirer_name <> p.target_name AND f.fare_cents > 0 AND f.passengers > 0
  GROUP BY ALL
), others AS (
  SELECT proposal_id, origin_airport_id, dest_airport_id, min(fare) AS lowest_other_fare
  FROM fares WHERE carrier_name <> target_name GROUP BY ALL
)
SELECT a.proposal_id, a.origin_airport_id, a.dest_airport_id, a.fare AS acquirer_fare, t.fare AS target_fare,
  lowest_other_fare,
  CASE WHEN t.fare < lowest_other_fare THEN 100 * (lowest_other_fare - t.fare) / t.fare ELSE 0 END AS rise_pct
FROM fares a
JOIN fares t USING (proposal_id, origin_airport_id, dest_airport_id)
JOIN others USING (proposal_id, origin_airport_id, dest_airport_id)
WHERE a.carrier_name = a.acquirer_name AND t.carrier_name = t.target_name
