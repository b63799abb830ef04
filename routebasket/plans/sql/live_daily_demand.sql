SELECT company, branch, sku, sale_date, count(*) AS line_count,
  sum(coalesce(cases, 0))::DECIMAL(28, 4) AS cases, sum(coalesce(unit_cases, 0))::DECIMAL(28, 4) AS unit_cases
FROM product_lines
WHERE branch IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
