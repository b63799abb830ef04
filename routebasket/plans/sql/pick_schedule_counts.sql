SELECT column_name, value_text, count(*) AS picks
FROM (
  SELECT unnest(['visit_days', 'cadence', 'last_visit', 'category']) AS column_name,
    unnest([visit_days, cadence, last_visit::VARCHAR, category]) AS value_text
  FROM apply_rules JOIN due_customers USING (customer_id)
)
GROUP BY ALL
