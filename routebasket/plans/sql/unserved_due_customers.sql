SELECT customer_id, route, segment, count(sku) AS candidates,
  CASE
    WHEN count(sku) = 0 THEN 'no_sales'
    WHEN count(sku) > count(dropped_by) THEN 'no_category'
    ELSE arg_max(
      dropped_by, list_position(['route', 'assortment', 'stock', 'inactive', 'suggested', 'bought'], dropped_by)
    )
  END AS reason
FROM due_customers
ANTI JOIN apply_rules USING (customer_id)
LEFT JOIN screen_candidates USING (customer_id)
GROUP BY ALL
