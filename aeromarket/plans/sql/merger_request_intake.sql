WITH matches AS (
  SELECT p.proposal_id,
    (SELECT CASE WHEN count(*) = 1 THEN max(airline_id) END FROM carriers
      WHERE lower(trim(carrier_name)) = lower(trim(p.acquirer_name))) AS acquirer_id,
    (SELECT CASE WHEN count(*) = 1 THEN max(airline_id) END FROM carriers
      WHERE lower(trim(carrier_name)) = lower(trim(p.target_name))) AS target_id
  FROM merger_proposals p
)
SELECT proposal_id, acquirer_id, target_id,
  CASE
    WHEN acquirer_id IS NULL OR target_id IS NULL THEN 'unknown_carrier'
    WHEN acquirer_id = target_id THEN 'same_carrier'
    WHEN start_quarter NOT BETWEEN 1 AND 4 OR end_quarter NOT BETWEEN 1 AND 4
      OR (start_year, start_quarter) > (end_year, end_quarter) THEN 'bad_period'
    WHEN service_class IS NULL OR service_class NOT IN ('F', 'L', 'G', 'P') THEN 'bad_class'
  END AS problem
FROM merger_proposals JOIN matches USING (proposal_id)
