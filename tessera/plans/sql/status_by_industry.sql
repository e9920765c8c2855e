SELECT account_status, industry, total_amount, loan_count,
  100.0 * CAST(total_amount AS DOUBLE) / NULLIF(CAST(SUM(total_amount) OVER (PARTITION BY industry) AS DOUBLE), 0) AS amount_percent,
  100.0 * loan_count / NULLIF(CAST(SUM(loan_count) OVER (PARTITION BY industry) AS DOUBLE), 0) AS count_percent
FROM (SELECT account_status, industry, CAST(COALESCE(SUM(current_principal), 0) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS loan_count
      FROM book WHERE industry IS NOT NULL GROUP BY account_status, industry) agg
