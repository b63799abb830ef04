SELECT *,
  len([active FOR active IN active_months IF active BETWEEN '2023-05' AND '2024-04']) AS m12,
  len([active FOR active IN active_months IF active BETWEEN '2023-11' AND '2024-04']) AS m6,
  CASE
    WHEN active_months = [] THEN NULL WHEN m6 < 4 THEN 'Irregular' WHEN m6 < 6 THEN 'Riesgo'
    WHEN m12 = 6 THEN 'Regular' WHEN m12 < 12 THEN 'Frecuente' ELSE 'Super'
  END AS regularity_class,
  CASE WHEN active_months = [] THEN NULL WHEN m6 < 4 THEN 'Irregular' ELSE 'Regular' END AS regularity,
  CASE WHEN created > DATE '2023-05-17' THEN 'new_client' WHEN created IS NULL THEN 'nf' ELSE 'old_client' END AS tenure
FROM (
  SELECT customer_id, company, customer_code, route, visit_days, cadence, last_visit, segment,
    any_value(trade ORDER BY sale_date, trade) AS trade,
    any_value(subtrade ORDER BY sale_date, subtrade) AS subtrade,
    any_value(branch ORDER BY sale_date, branch) AS branch,
    any_value(module ORDER BY sale_date, module) AS module,
    any_value(created ORDER BY sale_date, created) AS created,
    list_reverse_sort(list_distinct(list(strftime(sale_date, '%Y-%m'))))[:12] AS active_months
  FROM prepare_due_sales
  GROUP BY ALL
)
