WITH RECURSIVE links AS (
    SELECT DISTINCT year, origin_airport_id AS a, dest_airport_id AS b
    FROM domestic_market
    WHERE class = 'F' AND passengers > 0
),
undirected AS (
    SELECT year, a, b FROM links
    UNION
    SELECT year, b, a FROM links
),
nodes AS (
    SELECT year, a AS node FROM undirected
),
reach(year, start, node) AS (
    SELECT year, node, node FROM nodes
    UNION
    SELECT r.year, r.start, u.b
    FROM reach AS r
    JOIN undirected AS u ON u.year = r.year AND u.a = r.node
),
component AS (
    SELECT year, node, MIN(start) AS component_id
    FROM reach
    GROUP BY year, node
)
SELECT year, node AS airport_id, component_id,
       CAST(COUNT(*) OVER (PARTITION BY year, component_id) AS BIGINT) AS component_size
FROM component
