SELECT DISTINCT origin, dest, unique_carrier_name AS airline
FROM domestic_market
WHERE year * 4 + quarter BETWEEN 2021 * 4 + 3 AND 2022 * 4 + 2 AND class = 'F'
  AND unique_carrier_name = 'Bluefin Airways'
