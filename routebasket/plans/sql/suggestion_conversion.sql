WITH suggested AS (
  SELECT DISTINCT run_date, cliente, producto FROM dated_orders WHERE compania = '0030' AND run_date < DATE '2024-05-17'
)
SELECT run_date, producto AS sku, count(DISTINCT cliente) AS suggestions, count(DISTINCT customer_code) AS converted,
  converted / suggestions AS conversion_rate, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net_amount,
  run_date + 6 <= DATE '2024-05-16' AS complete
FROM suggested
LEFT JOIN (FROM company_lines WHERE cases > 0) l
  ON customer_code = cliente AND l.sku = producto AND sale_date BETWEEN run_date AND run_date + 6
GROUP BY run_date, producto
