SELECT *,
  CASE WHEN prior_amount = 0 THEN -1 ELSE (recent_amount - prior_amount)::DOUBLE / prior_amount::DOUBLE * 100 END
    AS change_pct,
  CASE sign(change_pct) WHEN 1 THEN 'S' WHEN 0 THEN 'M' ELSE 'B' END AS trend,
  (1 - sign(change_pct))::INT AS trend_rank
FROM (
  SELECT population, route, sku,
    coalesce(sum(net_amount) FILTER (age < 30), 0)::DECIMAL(28, 2) AS recent_amount,
    coalesce(sum(net_amount) FILTER (age >= 30), 0)::DECIMAL(28, 2) AS prior_amount
  FROM (SELECT *, (FROM run_day) - sale_date AS age FROM lines_by_population)
  WHERE route IS NOT NULL AND sku IS NOT NULL AND age BETWEEN 0 AND 59
  GROUP BY ALL
)
