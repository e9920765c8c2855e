-- Shared cleaning steps of the loan reports, as DuckDB common table expressions.
-- rc: cleaned repayments; bc: cleaned borrowers; book: their inner join with status and start month.
rp AS (
  SELECT loan_id, client_uuid,
    CAST(strptime(NULLIF(TRIM(start_date), ''), '%Y-%m-%d') AS DATE) AS start_date,
    CAST(strptime(NULLIF(TRIM(original_due_date), ''), '%Y-%m-%d') AS DATE) AS original_due_date,
    CAST(strptime(NULLIF(TRIM(current_due_date), ''), '%Y-%m-%d') AS DATE) AS current_due_date,
    CAST(strptime(NULLIF(TRIM(deleted_date), ''), '%Y-%m-%d') AS DATE) AS deleted_date,
    CAST(strptime(NULLIF(TRIM(paid_date), ''), '%Y-%m-%d') AS DATE) AS paid_date,
    current_principal, current_interest, paid_principal AS raw_pp, paid_interest AS raw_pi, times_rescheduled
  FROM repayments
),
rz AS (
  SELECT *,
    CAST(CASE WHEN raw_pp IS NULL OR deleted_date IS NOT NULL THEN 0 ELSE raw_pp END AS DECIMAL(18,2)) AS paid_principal,
    CAST(CASE WHEN raw_pi IS NULL OR deleted_date IS NOT NULL THEN 0 ELSE raw_pi END AS DECIMAL(18,2)) AS paid_interest
  FROM rp
),
rc AS (
  SELECT loan_id, client_uuid, start_date, original_due_date, current_due_date, deleted_date, paid_date,
    current_principal, current_interest, paid_principal, paid_interest,
    CAST(current_principal - paid_principal AS DECIMAL(18,2)) AS outstanding_principal,
    CAST(current_interest - paid_interest AS DECIMAL(18,2)) AS outstanding_interest,
    CAST(CAST(current_principal - paid_principal AS DECIMAL(18,2)) + CAST(current_interest - paid_interest AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS total_outstanding,
    COALESCE(current_due_date <= DATE '2020-05-23', false) AS is_due,
    COALESCE(current_due_date < paid_date, false) AS is_late,
    times_rescheduled
  FROM rz
),
bc AS (
  SELECT client_uuid,
    COALESCE(company_type, 'NA') AS company_type,
    CASE WHEN company_size IS NULL THEN 'NA'
         WHEN company_size IN ('1-10', 'less than 10') THEN '1 - 10'
         WHEN company_size = '21-30' THEN '10 - 49'
         WHEN company_size IN ('1 - 10', '10 - 49', '50 - 99', '100 - 199', 'more than 200', 'NA') THEN company_size
         ELSE NULL END AS company_size,
    industry
  FROM borrowers
),
book AS (
  SELECT rc.*, bc.company_type, bc.company_size, bc.industry,
    CASE WHEN total_outstanding IS NULL THEN 'Early'
         WHEN is_due AND total_outstanding <= 0 AND is_late THEN 'Late'
         WHEN is_due AND total_outstanding <= 0 THEN 'On time'
         WHEN is_due AND total_outstanding > 0 THEN 'Late'
         WHEN NOT is_due AND total_outstanding = 0 THEN 'Early'
         ELSE 'On time' END AS account_status,
    CAST(date_trunc('month', start_date) AS DATE) AS start_month,
    date_diff('day', start_date, current_due_date) AS duration_days,
    CASE WHEN date_diff('day', start_date, current_due_date) = 0 THEN 0.0
         WHEN date_diff('day', start_date, current_due_date) IS NULL OR current_principal IS NULL OR current_principal = 0 THEN NULL
         ELSE CAST(current_interest AS DOUBLE) / (CAST(current_principal AS DOUBLE) * (date_diff('day', start_date, current_due_date) / 365.0)) END AS annual_rate
  FROM rc JOIN bc ON rc.client_uuid = bc.client_uuid
)
