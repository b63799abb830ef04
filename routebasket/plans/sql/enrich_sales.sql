SELECT p.customer_id, l.company, l.customer_code,
  coalesce(p.branch, l.branch) AS branch, p.route, coalesce(p.module, l.module) AS module, l.sku,
  (SELECT min(description) FROM load_active_products m WHERE m.sku = l.sku) AS description,
  CASE l.brand WHEN 'ZUMVREO' THEN 'ZUMBREO' ELSE l.brand END AS brand,
  l.category, l.sale_date, date_trunc('month', l.sale_date)::DATE AS sale_month,
  l.cases, l.unit_cases, l.net_amount, l.trade, l.subtrade, l.created,
  p.visit_days, p.cadence, p.last_visit, p.segment
FROM company_lines l
JOIN current_visit_plan p USING (customer_code)
