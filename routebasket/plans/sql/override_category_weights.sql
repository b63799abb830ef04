SELECT p.subtrade, p.category,
  CASE WHEN overridden THEN coalesce(h.weight, 5) ELSE w.weight END AS weight,
  CASE WHEN NOT overridden THEN 'computed' WHEN h.weight IS NULL THEN 'default' ELSE 'override' END AS origin
FROM (
  SELECT DISTINCT subtrade, category, coalesce(subtrade = 'TIENDITA', true) AS overridden
  FROM batch_rows
  WHERE category IS NOT NULL
) p
LEFT JOIN category_weights w ON w.subtrade = p.subtrade AND w.category = p.category
LEFT JOIN corner_shop_weights h ON h.category = p.category
