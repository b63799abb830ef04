SELECT column_name, value_text, count(*) AS row_count
FROM (
  SELECT unnest(['visit_days', 'cadence', 'segment_code', 'last_visit']) AS column_name,
    unnest([visit_days, cadence, segment_code, last_visit::VARCHAR]) AS value_text
  FROM visit_plan
)
GROUP BY ALL
