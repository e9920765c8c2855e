SELECT company_type, COUNT(*) AS loans,
  100.0 * COALESCE(SUM(annual_rate), 0) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS standard_rate,
  100.0 * COALESCE(SUM(CAST(current_principal AS DOUBLE) * annual_rate), 0) / NULLIF(SUM(CAST(current_principal AS DOUBLE)), 0) AS weighted_rate
FROM book WHERE company_type IS NOT NULL GROUP BY company_type
