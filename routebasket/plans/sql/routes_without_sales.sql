SELECT customer_id, route, branch, customer_id IN (SELECT customer_id FROM due_customers) AS is_due
FROM current_visit_plan
ANTI JOIN enrich_sales USING (route)
