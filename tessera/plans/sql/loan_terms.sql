SELECT loan_id, start_date, current_due_date, current_principal, current_interest,
  CAST(date_diff('day', start_date, current_due_date) AS INTEGER) AS duration_days,
  date_diff('day', start_date, current_due_date) / 365.0 AS duration_years,
  CASE WHEN date_diff('day', start_date, current_due_date) = 0 THEN 0.0
       WHEN date_diff('day', start_date, current_due_date) IS NULL OR current_principal IS NULL OR current_principal = 0 THEN NULL
       ELSE CAST(current_interest AS DOUBLE) / (CAST(current_principal AS DOUBLE) * (date_diff('day', start_date, current_due_date) / 365.0)) END AS annual_rate
FROM rc
