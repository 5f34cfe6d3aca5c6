WITH p AS (
    SELECT unique_carrier, airline_id, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(*) AS rows,
           COUNT(DISTINCT unique_carrier_name) AS names
    FROM domestic_market GROUP BY unique_carrier, airline_id
),
r AS (SELECT * FROM p WHERE unique_carrier IN (SELECT unique_carrier FROM p GROUP BY unique_carrier HAVING COUNT(*) > 1))
SELECT unique_carrier, airline_id, first_year, last_year, CAST(rows AS BIGINT) AS rows, CAST(names AS BIGINT) AS names,
       EXISTS (SELECT 1 FROM r AS o WHERE o.unique_carrier = r.unique_carrier AND o.airline_id <> r.airline_id
               AND o.first_year <= r.last_year AND o.last_year >= r.first_year) AS overlapping
FROM r
