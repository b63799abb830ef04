SELECT route, sku, max(sale_date) AS last_sale,
  coalesce(last_sale > DATE '2024-05-02', false) AS in_14_days,
  coalesce(last_sale > DATE '2024-04-16', false) AS in_30_days
FROM product_lines
WHERE route IS NOT NULL
GROUP BY route, sku
