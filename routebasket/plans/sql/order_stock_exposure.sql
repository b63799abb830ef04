SELECT *, greatest(suggested_cases - stock_cases, 0)::DECIMAL(28, 4) AS shortfall
FROM (
  SELECT sucursal::BIGINT AS branch, producto AS sku, sum(cajas)::BIGINT AS suggested_cases
  FROM publish_orders
  WHERE sucursal IS NOT NULL
  GROUP BY ALL
)
LEFT JOIN (SELECT branch, sku, max(stock_cases) AS stock_cases FROM stock_snapshot WHERE company = 30 GROUP BY ALL)
  USING (branch, sku)
