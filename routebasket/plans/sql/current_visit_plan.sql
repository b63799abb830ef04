SELECT 'MX|0030|' || customer_code AS customer_id,
  customer_code, route, module, branch, visit_days, cadence, last_visit,
  CASE segment_code
    WHEN 'S1' THEN 'BLINDAR' WHEN 'S2' THEN 'DESARROLLAR' WHEN 'S4' THEN 'MANTENER' ELSE 'OPTIMIZAR'
  END AS segment
FROM (SELECT * REPLACE (coalesce(last_visit, (FROM run_day) - 7) AS last_visit) FROM visit_plan)
WHERE company = 30 AND channel = 2 AND route IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY customer_code ORDER BY last_visit DESC, route, module, branch, visit_days, cadence, segment_code
) = 1
