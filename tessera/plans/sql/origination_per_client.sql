SELECT start_month, COUNT(*) AS active_clients, AVG(CAST(amount AS DOUBLE)) AS avg_amount, AVG(CAST(loans AS DOUBLE)) AS avg_loans
FROM (SELECT start_month, client_uuid, COALESCE(SUM(current_principal), 0) AS amount, COUNT(*) AS loans
      FROM book GROUP BY start_month, client_uuid) per_client
GROUP BY start_month
