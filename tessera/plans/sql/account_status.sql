SELECT loan_id, is_due, is_late, total_outstanding,
  CASE WHEN total_outstanding IS NULL THEN 'Early'
       WHEN is_due AND total_outstanding <= 0 AND is_late THEN 'Late'
       WHEN is_due AND total_outstanding <= 0 THEN 'On time'
       WHEN is_due AND total_outstanding > 0 THEN 'Late'
       WHEN NOT is_due AND total_outstanding = 0 THEN 'Early'
       ELSE 'On time' END AS account_status,
  CASE WHEN total_outstanding IS NULL THEN 'On time'
       WHEN is_due AND total_outstanding <= 0 AND is_late THEN 'Late'
       WHEN is_due AND total_outstanding <= 0 THEN 'On time'
       WHEN is_due AND total_outstanding > 0 THEN 'Late'
       WHEN NOT is_due AND total_outstanding <= 0 THEN 'Early'
       ELSE 'On time' END AS status_intended
FROM rc
