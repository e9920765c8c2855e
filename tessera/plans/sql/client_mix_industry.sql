SELECT start_month, industry, clients,
  100.0 * clients / NULLIF(CAST(SUM(clients) OVER (PARTITION BY start_month) AS DOUBLE), 0) AS percent
FROM (SELECT start_month, industry, COUNT(DISTINCT client_uuid) AS clients
      FROM book WHERE industry IS NOT NULL GROUP BY start_month, industry) agg
