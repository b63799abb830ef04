SELECT run_date, scope, code, count(DISTINCT (compania, cliente)) AS customers, count(DISTINCT route) AS routes,
  count(DISTINCT (compania, cliente)) FILTER (route IS NOT NULL) / nullif(routes, 0) AS customers_per_route,
  count(DISTINCT (compania, cliente, producto)) / customers AS products_per_customer
FROM (
  SELECT o.*, route, unnest(['run', 'branch', 'route']) AS scope, unnest(['all', sucursal, route::VARCHAR]) AS code
  FROM dated_orders o
  LEFT JOIN current_visit_plan ON customer_code = CASE compania WHEN '0030' THEN cliente END
)
GROUP BY run_date, scope, code
