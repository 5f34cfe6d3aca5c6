WITH a AS (
    SELECT year, airline_id, class, COALESCE(SUM(passengers), 0) AS passengers, COALESCE(SUM(freight), 0) AS freight,
           COALESCE(SUM(mail), 0) AS mail, COUNT(*) AS lines
    FROM domestic_market GROUP BY year, airline_id, class
)
SELECT year, airline_id, class, CAST(passengers AS BIGINT) AS passengers, CAST(freight AS BIGINT) AS freight,
       CAST(mail AS BIGINT) AS mail, CAST(lines AS BIGINT) AS lines,
       CAST(100.0 * passengers / NULLIF(SUM(passengers) OVER (PARTITION BY year, airline_id), 0) AS DOUBLE) AS passenger_pct
FROM a
