SELECT company, branch, count(DISTINCT sku) AS skus, count(DISTINCT customer_code) AS customers,
  count(DISTINCT route) AS routes
FROM product_lines
WHERE branch IS NOT NULL
GROUP BY ALL
