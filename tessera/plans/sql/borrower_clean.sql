SELECT client_uuid, company_type, company_size,
  CAST(CASE company_size WHEN '1 - 10' THEN 1 WHEN '10 - 49' THEN 2 WHEN '50 - 99' THEN 3
       WHEN '100 - 199' THEN 4 WHEN 'more than 200' THEN 5 WHEN 'NA' THEN 6 END AS INTEGER) AS size_rank,
  industry
FROM bc
