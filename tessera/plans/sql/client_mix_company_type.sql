SELECT start_month, company_type, clients,
  100.0 * clients / NULLIF(CAST(SUM(clients) OVER (PARTITION BY start_month) AS DOUBLE), 0) AS percent
FROM (SELECT start_month, company_type, COUNT(DISTINCT client_uuid) AS clients
      FROM book WHERE company_type IS NOT NULL GROUP BY start_month, company_type) agg
