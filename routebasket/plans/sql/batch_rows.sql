-- The current extract's rows, with the product code and the cleaned labels.
SELECT * REPLACE (
    regexp_replace(brand, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS brand,
    regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS category,
    CASE WHEN created BETWEEN 10000000 AND 99999999 THEN try_strptime(created::VARCHAR, '%Y%m%d')::DATE END AS created
  ),
  try_cast(regexp_extract(product_key, '(?:^|\|)([0-9]{1,18})$', 1) AS BIGINT) AS sku
FROM sales_extract
WHERE batch_date = 20240516
