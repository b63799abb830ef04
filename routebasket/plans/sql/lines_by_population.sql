-- The feature jobs look at the whole batch; the rules use the same formulas on the due customers' lines.
SELECT 'batch' AS population, company, branch, route, sku, subtrade, category, sale_date, cases, net_amount
FROM batch_rows
UNION ALL
SELECT 'due', company, branch, route, sku, subtrade, category, sale_date, cases, net_amount
FROM prepare_due_sales
