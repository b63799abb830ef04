SELECT k.customer_id, k.category, k.sku,
  (
    SELECT count(DISTINCT category) FROM screen_candidates s
    WHERE s.customer_id = k.customer_id AND coalesce(dropped_by, 'bought') = 'bought'
  )::INT AS category_count,
  (SELECT min(description) FROM load_active_products m WHERE m.sku = k.sku) AS description,
  CASE regularity WHEN 'Regular' THEN trade END AS trade, subtrade, regularity, created, tenure,
  k.segment, visit_days, cadence, last_visit, company, branch, customer_code, module, route, weight, category_rank
FROM apply_rules k
JOIN due_profiles USING (customer_id)
