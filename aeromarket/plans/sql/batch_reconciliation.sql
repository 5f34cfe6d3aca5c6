WITH a AS (SELECT batch_id, COUNT(*) AS r, COALESCE(SUM(passengers), 0) AS p FROM domestic_market GROUP BY batch_id),
j AS (
    SELECT COALESCE(b.batch_id, a.batch_id) AS batch_id, b.batch_id IS NOT NULL AS in_lookup, a.batch_id IS NOT NULL AS in_fact,
           COALESCE(a.r, 0) AS r, COALESCE(a.p, 0) AS p, b.declared_rows, b.declared_passengers
    FROM load_batches AS b FULL OUTER JOIN a ON a.batch_id = b.batch_id
)
SELECT batch_id, CAST(r AS BIGINT) AS actual_rows, CAST(p AS BIGINT) AS actual_passengers, declared_rows, declared_passengers,
       CASE WHEN NOT in_lookup THEN 'missing_file'
            WHEN NOT in_fact THEN 'empty'
            WHEN COALESCE(declared_rows <> r, FALSE) OR COALESCE(declared_passengers <> p, FALSE) THEN 'mismatch'
            WHEN declared_rows IS NULL OR declared_passengers IS NULL THEN 'undeclared'
            ELSE 'ok' END AS status
FROM j
