SELECT rule_set, 'MX' AS pais, '0030' AS compania, printf('%02d', branch) AS sucursal, customer_code AS cliente,
  module AS modulo, sku AS producto, 1 AS cajas, 0 AS unidades, (FROM run_day) + 1 AS fecha,
  k.segment, category, category_rank
FROM picks_by_variant k
JOIN due_profiles USING (customer_id)
