SELECT *, (row_number() OVER (PARTITION BY route, kind ORDER BY code) - 1)::INT AS model_index
FROM (
  SELECT route, 'customer' AS kind, customer_code AS code FROM route_pairs
  UNION
  SELECT route, 'sku', sku FROM route_pairs
)
