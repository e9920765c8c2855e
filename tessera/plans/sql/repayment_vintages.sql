SELECT start_month, age_months, lent, repaid, 100.0 * CAST(repaid AS DOUBLE) / NULLIF(CAST(lent AS DOUBLE), 0) AS repaid_percent
FROM (
  SELECT m.start_month, CAST(m.age AS INTEGER) AS age_months,
    CAST(COALESCE(SUM(b.current_principal), 0) AS DECIMAL(18,2)) AS lent,
    CAST(COALESCE(SUM(b.paid_principal) FILTER (b.paid_date <= DATE '2020-05-23'
      AND date_trunc('month', b.paid_date) <= m.start_month + to_months(CAST(m.age AS INTEGER))), 0) AS DECIMAL(18,2)) AS repaid
  FROM (SELECT start_month, unnest(range(date_diff('month', start_month, DATE '2020-05-01') + 1)) AS age
        FROM (SELECT DISTINCT start_month FROM book WHERE start_month <= DATE '2020-05-01')) m
  JOIN book b ON b.start_month = m.start_month
  GROUP BY m.start_month, m.age
) v
