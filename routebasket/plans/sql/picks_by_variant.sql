-- The popularity picks under the current rules, the optional ones, and the two segment-file variants.
WITH best AS (
  SELECT *
  FROM (SELECT *, unnest(['current', 'optional', 'file', 'file_demoted']) AS rule_set FROM candidate_evidence)
  WHERE category IS NOT NULL AND allowed AND active AND NOT suggested AND NOT bought
    AND CASE rule_set
      WHEN 'current' THEN days_since_route_sale < 14 AND stocked_by_day
      WHEN 'optional' THEN days_since_route_sale < 14 AND stocked_by_line AND in_warehouse AND NOT blocked
      ELSE days_since_route_sale < 30
    END
  QUALIFY row_number() OVER (PARTITION BY rule_set, customer_id, category ORDER BY trend_rank, model_rank) = 1
), weighed AS (
  SELECT rule_set, b.customer_id, b.category, b.sku, b.trend_rank, b.model_rank,
    CASE rule_set WHEN 'file' THEN f.segment WHEN 'file_demoted' THEN f.demoted_segment ELSE p.segment END AS segment,
    coalesce(
      CASE WHEN rule_set = 'optional' AND coalesce(p.subtrade = 'TIENDITA', true) THEN h.weight ELSE w.weight END, 5
    ) AS weight
  FROM best b
  JOIN due_profiles p ON p.customer_id = b.customer_id
  JOIN assign_file_segments f ON f.customer_id = b.customer_id
  LEFT JOIN weights_by_population w ON w.population = 'due' AND w.subtrade = p.subtrade AND w.category = b.category
  LEFT JOIN corner_shop_weights h ON h.category = b.category
)
SELECT rule_set, customer_id,
  row_number() OVER (PARTITION BY rule_set, customer_id ORDER BY weight, category)::INT AS category_rank,
  category, sku, segment, weight, trend_rank, model_rank
FROM weighed
QUALIFY category_rank <= CASE segment
  WHEN 'BLINDAR' THEN 1 WHEN 'MANTENER' THEN 2 WHEN 'DESARROLLAR' THEN 3 WHEN 'OPTIMIZAR' THEN 4 ELSE 5
END
