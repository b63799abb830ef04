SELECT company, customer_code, sku, count(DISTINCT sale_date)::INT AS frequency, max(sale_date) AS last_sale,
  max(sale_date) > DATE '2024-05-02' AS bought_recently
FROM product_lines
WHERE sale_date IS NOT NULL
GROUP BY ALL
