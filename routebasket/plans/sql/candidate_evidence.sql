-- Everything that any variant of the rules asks about a candidate.
SELECT c.customer_id, c.sku, c.model_rank,
  (SELECT min(category) FROM prepare_due_sales l WHERE l.sku = c.sku) AS category,
  coalesce(
    (SELECT trend_rank FROM trend_by_population t WHERE population = 'due' AND t.route = p.route AND t.sku = c.sku), 3
  ) AS trend_rank,
  (FROM run_day) - (SELECT max(sale_date) FROM prepare_due_sales l WHERE l.route = p.route AND l.sku = c.sku)
    AS days_since_route_sale,
  EXISTS (FROM customer_assortment a WHERE a.company = 30 AND a.customer_code = p.customer_code AND a.sku = c.sku)
    AS allowed,
  EXISTS (
    FROM stock_cover_by_population s
    WHERE population = 'due' AND basis = 'day' AND in_stock AND s.branch = p.branch AND s.sku = c.sku
  ) AS stocked_by_day,
  EXISTS (
    FROM stock_cover_by_population s
    WHERE population = 'due' AND basis = 'line' AND in_stock AND s.branch = p.branch AND s.sku = c.sku
  ) AS stocked_by_line,
  EXISTS (FROM inventory_cover i WHERE available AND i.branch = p.branch AND i.sku = c.sku) AS in_warehouse,
  EXISTS (FROM active_skus a WHERE a.sku = c.sku) AS active,
  EXISTS (FROM blocked_skus b WHERE b.sku = c.sku) AS blocked,
  EXISTS (FROM recent_suggestions r WHERE r.customer_id = c.customer_id AND r.sku = c.sku) AS suggested,
  EXISTS (
    FROM prepare_due_sales l WHERE l.customer_id = c.customer_id AND l.sku = c.sku AND sale_date > (FROM run_day) - 14
  ) AS bought
FROM popularity_candidates c
JOIN due_profiles p USING (customer_id)
