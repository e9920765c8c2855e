SELECT start_month, max_rescheduled, COUNT(*) AS clients,
  100.0 * COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY start_month) AS DOUBLE) AS percent
FROM (SELECT start_month, client_uuid, MAX(times_rescheduled) AS max_rescheduled FROM book GROUP BY start_month, client_uuid) c
GROUP BY start_month, max_rescheduled
