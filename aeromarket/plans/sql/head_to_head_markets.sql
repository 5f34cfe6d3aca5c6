WITH scoped AS (
    SELECT * FROM domestic_market
    WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
),
a AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Bluefin Airways'),
b AS (SELECT DISTINCT origin, dest FROM scoped WHERE unique_carrier_name = 'Zephyr Air Lines')
SELECT CAST(COUNT(*) AS BIGINT) AS head_to_head_markets
FROM a JOIN b ON a.origin = b.origin AND a.dest = b.dest
