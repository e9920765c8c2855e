SELECT start_month, CAST(COALESCE(SUM(current_principal), 0) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS loan_count
FROM book GROUP BY start_month
