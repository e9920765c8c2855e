-- Uses the input tables beside the shared book.
SELECT 'exported' AS item, COUNT(*) AS rows, COUNT(DISTINCT loan_id) AS loans,
  CAST(COALESCE(SUM(current_principal), 0) AS DECIMAL(18,2)) AS principal FROM repayments
UNION ALL
SELECT 'orphaned', COUNT(*), COUNT(DISTINCT loan_id), CAST(COALESCE(SUM(current_principal), 0) AS DECIMAL(18,2))
FROM repayments r WHERE NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.client_uuid = r.client_uuid)
UNION ALL
SELECT 'fan-out', CAST(COALESCE(SUM(m - 1), 0) AS BIGINT), COUNT(DISTINCT loan_id), CAST(COALESCE(SUM((m - 1) * current_principal), 0) AS DECIMAL(18,2))
FROM repayments JOIN (SELECT client_uuid, COUNT(*) AS m FROM borrowers GROUP BY client_uuid HAVING COUNT(*) > 1) USING (client_uuid)
UNION ALL
SELECT 'book', COUNT(*), COUNT(DISTINCT loan_id), CAST(COALESCE(SUM(current_principal), 0) AS DECIMAL(18,2)) FROM book
UNION ALL
SELECT 'clean', COUNT(*), COUNT(loan_id), CAST(COALESCE(SUM(p), 0) AS DECIMAL(18,2))
FROM (SELECT loan_id, MAX(current_principal) AS p FROM book GROUP BY loan_id)
