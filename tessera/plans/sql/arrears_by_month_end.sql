-- Balance at every month's end by months overdue.
, dates AS (
    SELECT least(last_day(m::DATE), DATE '2020-05-23') AS report_date
    FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM book))::TIMESTAMP, TIMESTAMP '2020-05-01', INTERVAL 1 MONTH)) AS m)
), owing AS (
    SELECT report_date,
           CASE WHEN current_due_date IS NULL OR current_due_date > report_date THEN 0
                ELSE 1 + date_diff('month', current_due_date, report_date) END AS months_overdue,
           current_principal + current_interest
             - CASE WHEN paid_date <= report_date THEN paid_principal + paid_interest ELSE 0 END AS owed
    FROM book JOIN dates ON start_date <= report_date
)
SELECT report_date, months_overdue, count(*) AS loans, sum(owed) AS owed,
       100.0 * sum(owed)::DOUBLE / sum(sum(owed)) OVER (PARTITION BY report_date)::DOUBLE AS owed_percent
FROM owing WHERE owed > 0 GROUP BY report_date, months_overdue
