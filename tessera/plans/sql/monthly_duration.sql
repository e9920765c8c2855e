SELECT start_month,
  COALESCE(SUM(CAST(duration_days AS DOUBLE)), 0) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS standard_days,
  COALESCE(SUM(CAST(current_principal AS DOUBLE) * duration_days), 0) / NULLIF(SUM(CAST(current_principal AS DOUBLE)), 0) AS weighted_days
FROM book GROUP BY start_month
