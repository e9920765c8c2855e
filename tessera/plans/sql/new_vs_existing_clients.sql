SELECT start_month, client_type, clients,
  100.0 * clients / NULLIF(CAST(SUM(clients) OVER (PARTITION BY start_month) AS DOUBLE), 0) AS percent
FROM (
  SELECT a.start_month, t.client_type,
    CAST(SUM(CASE WHEN (a.start_month = f.first_month) = (t.client_type = 'New') THEN 1 ELSE 0 END) AS BIGINT) AS clients
  FROM (SELECT DISTINCT client_uuid, start_month FROM book) a
  JOIN (SELECT client_uuid, MIN(start_month) AS first_month FROM book GROUP BY client_uuid) f ON a.client_uuid = f.client_uuid
  CROSS JOIN (VALUES ('New'), ('Existing')) t(client_type)
  GROUP BY a.start_month, t.client_type
) c
