SELECT grouping(year) = 1 AS all_years, grouping(airline_id) = 1 AS all_carriers, grouping(class) = 1 AS all_classes,
  year, airline_id, class, count(*) AS lines,
  coalesce(sum(passengers), 0)::BIGINT AS passengers, coalesce(sum(freight), 0)::BIGINT AS freight, coalesce(sum(mail), 0)::BIGINT AS mail
FROM domestic_market
GROUP BY GROUPING SETS (
  (year, airline_id, class), (year, airline_id), (year, class), (airline_id, class), (year), (airline_id), (class), ()
)
