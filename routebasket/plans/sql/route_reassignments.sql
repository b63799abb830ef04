SELECT l.route AS sale_route, p.route AS planned_route, count(DISTINCT customer_code) AS customers,
  count(*) AS line_count, sum(coalesce(net_amount, 0))::DECIMAL(28, 2) AS net_amount, max(sale_date) AS last_sale
FROM company_lines l
JOIN current_visit_plan p USING (customer_code)
WHERE l.route <> p.route
GROUP BY ALL
