SELECT company, customer_code,
  try_cast(regexp_extract(product_key, '(?:^|\|)([0-9]{1,18})$', 1) AS BIGINT) AS sku,
  count(DISTINCT sale_date)::INT AS frequency, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM sales_extract
WHERE sku IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
