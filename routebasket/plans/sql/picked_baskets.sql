SELECT string_agg(category, '-' ORDER BY category_rank) AS category_basket,
  string_agg(sku, '-' ORDER BY category_rank) AS sku_basket
FROM apply_rules
GROUP BY customer_id
