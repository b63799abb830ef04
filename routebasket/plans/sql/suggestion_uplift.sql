WITH offers AS (
  SELECT DISTINCT run_date, route, customer_code, sku
  FROM dated_orders JOIN current_visit_plan ON customer_code = cliente
  WHERE compania = '0030' AND run_date <= DATE '2024-05-10'
), sold AS (
  SELECT customer_code AS buyer, sku AS product, sale_date FROM company_lines WHERE cases > 0
), members AS (
  SELECT run_date, route, sku,
    (run_date, route, customer_code, sku) IN (SELECT (run_date, route, customer_code, sku) FROM offers) AS is_offered,
    EXISTS (FROM sold WHERE buyer = customer_code AND product = sku AND sale_date - run_date BETWEEN 0 AND 6) AS buys
  FROM (SELECT DISTINCT run_date, route, sku FROM offers)
  JOIN (SELECT DISTINCT run_date, route, customer_code FROM offers) USING (run_date, route)
  WHERE NOT EXISTS (FROM sold WHERE buyer = customer_code AND product = sku AND run_date - sale_date BETWEEN 1 AND 14)
), cells AS (
  SELECT sku, count_if(is_offered) AS n_offered, count_if(NOT is_offered) AS n_controls,
    count_if(is_offered AND buys) AS n_offered_buyers, count_if(NOT is_offered AND buys) AS n_control_buyers
  FROM members GROUP BY run_date, route, sku
)
SELECT sku, sum(n_offered)::BIGINT AS offered, sum(n_controls)::BIGINT AS controls,
  sum(n_offered_buyers)::BIGINT AS offered_buyers, sum(n_control_buyers)::BIGINT AS control_buyers,
  sum(n_offered * n_control_buyers / n_controls) AS expected_buyers, offered_buyers / nullif(expected_buyers, 0) AS lift
FROM cells WHERE n_offered > 0 AND n_controls > 0
GROUP BY sku
