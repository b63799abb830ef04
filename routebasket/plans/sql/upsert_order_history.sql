SELECT run_date, customer_id, sku FROM load_order_history WHERE run_date <> DATE '2024-05-17'
UNION ALL
SELECT DATE '2024-05-17', customer_id, sku FROM apply_rules
