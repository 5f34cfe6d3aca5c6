WITH n AS (
    SELECT airline_id, unique_carrier_name, COUNT(*) AS rows, MIN(year) AS first_year, MAX(year) AS last_year
    FROM domestic_market GROUP BY airline_id, unique_carrier_name
)
SELECT n.airline_id, n.unique_carrier_name, CAST(n.rows AS BIGINT) AS rows, n.first_year, n.last_year,
       COALESCE(n.unique_carrier_name = c.carrier_name, FALSE) AS exact_match,
       COALESCE(lower(regexp_replace(n.unique_carrier_name, '^\s+|\s+$', '', 'g'))
                = lower(regexp_replace(c.carrier_name, '^\s+|\s+$', '', 'g')), FALSE) AS loose_match
FROM n LEFT JOIN carriers AS c ON c.airline_id = n.airline_id
