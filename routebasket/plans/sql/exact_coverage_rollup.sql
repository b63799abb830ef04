-- The true counts that the coverage sketches estimate.
SELECT branch, sale_month, count(*) AS line_count,
  count(DISTINCT (company, customer_code)) AS customers, count(DISTINCT (company, customer_code, sku)) AS pairs
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM product_lines)
WHERE branch IS NOT NULL AND sale_date IS NOT NULL
GROUP BY CUBE (branch, sale_month)
