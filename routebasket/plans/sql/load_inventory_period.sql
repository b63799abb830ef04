SELECT inventory_date,
  try_cast(regexp_extract(branch_key, '^[^|]*\|([0-9]{1,18})(\||$)', 1) AS BIGINT) AS branch,
  try_cast(regexp_extract(article_key, '^[^|]*\|([0-9]{1,18})(\||$)', 1) AS BIGINT) AS sku,
  unit_cases
FROM daily_inventory
WHERE country = 'MX' AND period = '202405'
