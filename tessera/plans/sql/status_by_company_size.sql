SELECT account_status, company_size, total_amount, loan_count,
  100.0 * CAST(total_amount AS DOUBLE) / NULLIF(CAST(SUM(total_amount) OVER (PARTITION BY company_size) AS DOUBLE), 0) AS amount_percent,
  100.0 * loan_count / NULLIF(CAST(SUM(loan_count) OVER (PARTITION BY company_size) AS DOUBLE), 0) AS count_percent
FROM (
  SELECT s.account_status, l.company_size,
    CAST(COALESCE(a.total_amount, 0) AS DECIMAL(18,2)) AS total_amount, COALESCE(a.loan_count, 0) AS loan_count
  FROM (SELECT DISTINCT account_status FROM book) s
  CROSS JOIN (VALUES ('1 - 10'), ('10 - 49'), ('50 - 99'), ('100 - 199'), ('more than 200'), ('NA')) l(company_size)
  LEFT JOIN (SELECT account_status, company_size, COALESCE(SUM(current_principal), 0) AS total_amount, COUNT(*) AS loan_count
             FROM book WHERE company_size IS NOT NULL GROUP BY account_status, company_size) a
    ON a.account_status = s.account_status AND a.company_size = l.company_size
) agg
