WITH recent AS (
  SELECT * FROM lines_by_population WHERE branch IS NOT NULL AND sku IS NOT NULL AND sale_date >= (FROM run_day) - 12
), demands AS (
  SELECT population, 'day' AS basis, company, branch, sku,
    sum(coalesce(cases, 0)) AS sold, count(DISTINCT sale_date) AS n
  FROM recent
  GROUP BY ALL
  UNION ALL
  SELECT population, 'line', company, branch, sku, sum(cases), count(*) FROM recent WHERE cases > 0 GROUP BY ALL
)
SELECT population, basis, company, branch, sku, sold::DOUBLE / n AS demand, stock_cases,
  stock_cases::DOUBLE / nullif(demand, 0) AS cover_days,
  coalesce(sold > 0 AND stock_cases::DECIMAL(28, 4) * n::INT > 3 * sold, false) AS in_stock
FROM demands
LEFT JOIN (SELECT company, branch, sku, max(stock_cases) AS stock_cases FROM stock_snapshot GROUP BY ALL)
  USING (company, branch, sku)
