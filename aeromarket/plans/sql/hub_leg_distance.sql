WITH RECURSIVE links AS (
    SELECT DISTINCT year, origin_airport_id AS src, dest_airport_id AS dst
    FROM domestic_market
    WHERE class = 'F' AND passengers > 0 AND origin_airport_id <> dest_airport_id
),
walk(year, hub, node, legs) AS (
    SELECT l.year, l.src, l.dst, 1
    FROM links AS l
    JOIN airports AS h ON h.airport_id = l.src AND h.is_hub
    UNION
    SELECT w.year, w.hub, l.dst, w.legs + 1
    FROM walk AS w
    JOIN links AS l ON l.year = w.year AND l.src = w.node
    WHERE w.legs < (SELECT COUNT(*) FROM airports)
)
SELECT year, hub AS hub_airport_id, node AS airport_id, CAST(MIN(legs) AS INTEGER) AS legs
FROM walk
WHERE node <> hub
GROUP BY year, hub, node
