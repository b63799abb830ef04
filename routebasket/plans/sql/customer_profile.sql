SELECT *,
  CASE WHEN created IS NULL THEN 'nf' WHEN created > DATE '2023-05-17' THEN 'new_client' ELSE 'old_client' END AS tenure
FROM (
  SELECT company, customer_code,
    any_value(trade ORDER BY sale_date, trade) AS trade,
    any_value(subtrade ORDER BY sale_date, subtrade) AS subtrade,
    any_value(branch ORDER BY sale_date, branch) AS branch,
    any_value(route ORDER BY sale_date, route) AS route,
    any_value(module ORDER BY sale_date, module) AS module,
    any_value(created ORDER BY sale_date, created) AS created
  FROM batch_rows
  GROUP BY company, customer_code
)
