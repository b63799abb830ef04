WITH days AS (
  SELECT branch, sku, sale_date, sum(coalesce(unit_cases, 0)) AS sold
  FROM product_lines
  WHERE sale_date IS NOT NULL
  GROUP BY branch, sku, sale_date
  QUALIFY row_number() OVER (PARTITION BY branch, sku ORDER BY sale_date DESC) <= 3
)
SELECT branch, sku, unit_cases, sold::DOUBLE / n AS demand,
  CASE
    WHEN unit_cases = 0 THEN 0
    WHEN unit_cases IS NULL OR demand IS NULL THEN 1
    ELSE unit_cases::DOUBLE / nullif(demand, 0)
  END AS cover_days,
  CASE
    WHEN unit_cases = 0 THEN demand IS NOT NULL
    WHEN unit_cases IS NULL OR demand IS NULL THEN true
    WHEN sold = 0 THEN unit_cases > 0
    ELSE sign(unit_cases) = sign(sold) AND abs(unit_cases)::DECIMAL(28, 4) * n >= abs(sold)
  END AS available
FROM load_inventory_period
LEFT JOIN (SELECT branch, sku, sum(sold) AS sold, count(*)::INT AS n FROM days GROUP BY ALL) USING (branch, sku)
WHERE inventory_date = (FROM run_day) AND branch IS NOT NULL AND sku IS NOT NULL
