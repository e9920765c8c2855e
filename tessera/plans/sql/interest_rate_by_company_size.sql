SELECT l.company_size, COALESCE(a.loans, 0) AS loans, a.standard_rate, a.weighted_rate
FROM (VALUES ('1 - 10'), ('10 - 49'), ('50 - 99'), ('100 - 199'), ('more than 200'), ('NA')) l(company_size)
LEFT JOIN (
  SELECT company_size, COUNT(*) AS loans,
    100.0 * COALESCE(SUM(annual_rate), 0) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS standard_rate,
    100.0 * COALESCE(SUM(CAST(current_principal AS DOUBLE) * annual_rate), 0) / NULLIF(SUM(CAST(current_principal AS DOUBLE)), 0) AS weighted_rate
  FROM book WHERE company_size IS NOT NULL GROUP BY company_size
) a ON a.company_size = l.company_size
