SELECT d.segment, count(DISTINCT d.customer_id) AS due,
  count(DISTINCT k.customer_id) AS served, count(k.sku) AS order_lines
FROM due_customers d
LEFT JOIN apply_rules k ON k.customer_id = d.customer_id
GROUP BY ALL
