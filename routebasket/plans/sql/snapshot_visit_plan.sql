SELECT unnest([DATE '2024-05-15', DATE '2024-05-16']) AS snapshot_date, *
FROM visit_plan
WHERE company = 30 AND channel = 2 AND route IS NOT NULL
