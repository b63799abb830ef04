SELECT *,
  try_cast(regexp_extract(file_name, '^orders_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS run_date,
  'MX|' || compania || '|' || cliente AS customer_id,
  producto AS sku
FROM order_history
WHERE run_date IS NOT NULL
