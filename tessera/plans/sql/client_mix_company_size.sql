SELECT start_month, company_size, clients,
  100.0 * clients / NULLIF(CAST(SUM(clients) OVER (PARTITION BY start_month) AS DOUBLE), 0) AS percent
FROM (
  SELECT m.start_month, l.company_size, COALESCE(a.clients, 0) AS clients
  FROM (SELECT DISTINCT start_month FROM book) m
  CROSS JOIN (VALUES ('1 - 10'), ('10 - 49'), ('50 - 99'), ('100 - 199'), ('more than 200'), ('NA')) l(company_size)
  LEFT JOIN (SELECT start_month, company_size, COUNT(DISTINCT client_uuid) AS clients
             FROM book WHERE company_size IS NOT NULL GROUP BY start_month, company_size) a
    ON a.start_month = m.start_month AND a.company_size = l.company_size
) agg
