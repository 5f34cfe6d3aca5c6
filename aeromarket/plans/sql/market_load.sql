SELECT * FROM domestic_market
WHERE month BETWEEN 1 AND 12
  AND quarter = (month + 2) // 3
  AND class IN ('F', 'L', 'G', 'P')
  AND COALESCE(passengers, 0) >= 0
  AND COALESCE(freight, 0) >= 0
  AND COALESCE(mail, 0) >= 0
