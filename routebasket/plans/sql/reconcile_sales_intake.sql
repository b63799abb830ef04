SELECT outcome, count(*) AS line_count, count(DISTINCT (company, customer_code)) AS customers,
  sum(coalesce(net_amount, 0))::DECIMAL(28, 2) AS net_amount
FROM (
  SELECT *,
    CASE
      WHEN batch_date <> 20240516 THEN 'other_batch'
      WHEN company <> 30 THEN 'other_company'
      WHEN NOT regexp_matches(coalesce(product_key, ''), '(^|\|)[0-9]{1,18}$') THEN 'bad_product'
      WHEN customer_code NOT IN (SELECT customer_code FROM current_visit_plan) THEN 'not_planned'
      WHEN customer_code NOT IN (SELECT customer_code FROM due_customers) THEN 'not_due'
      ELSE 'kept'
    END AS outcome
  FROM sales_extract
)
GROUP BY outcome
