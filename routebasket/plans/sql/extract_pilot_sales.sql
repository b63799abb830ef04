SELECT customer_code, route, product_key, sale_date, batch_date, cases, net_amount,
  CASE WHEN by_route AND by_customer THEN 'both' WHEN by_route THEN 'route' ELSE 'customer' END AS matched_by
FROM (
  SELECT *,
    coalesce(route IN (20001, 20002, 20003, 20004), false) AS by_route,
    customer_code IN (
      SELECT customer_code FROM visit_plan
      WHERE company = 30 AND channel = 2 AND route IN (20001, 20002, 20003, 20004)
    ) AS by_customer
  FROM sales_extract
  WHERE company = 30
)
WHERE by_route OR by_customer
