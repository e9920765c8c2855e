SELECT client_uuid, MIN(start_month) AS first_month, MAX(start_month) AS last_month,
  COUNT(DISTINCT start_month) AS active_months, COUNT(*) AS loans
FROM book GROUP BY client_uuid
