SELECT origin, dest,
       CASE WHEN unique_carrier_name = 'Zephyr Air Lines' THEN 'Bluefin Airways' ELSE unique_carrier_name END
           AS merged_airline,
       CAST(SUM(passengers) AS BIGINT) AS tot_passengers
FROM domestic_market
WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
GROUP BY ALL
