SELECT *,
  CASE WHEN count(DISTINCT sku) OVER (PARTITION BY route) >= 10 THEN route::VARCHAR ELSE 'pool' END AS model_group
FROM enrich_sales
WHERE customer_id IN (SELECT customer_id FROM due_customers)
