SELECT loan_id, client_uuid, start_date, original_due_date, current_due_date, deleted_date, paid_date,
  current_principal, current_interest, paid_principal, paid_interest,
  outstanding_principal, outstanding_interest, total_outstanding, is_due, is_late, times_rescheduled,
  company_type, company_size, industry, account_status, start_month
FROM book
