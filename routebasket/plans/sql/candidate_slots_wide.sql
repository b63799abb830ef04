SELECT customer_id,
  s[1] AS r1, s[2] AS r2, s[3] AS r3, s[4] AS r4, s[5] AS r5,
  s[6] AS r6, s[7] AS r7, s[8] AS r8, s[9] AS r9, s[10] AS r10
FROM (
  SELECT customer_id, list(sku ORDER BY model_rank) FILTER (model_rank <= 10 AND dropped_by IS NULL) AS s
  FROM screen_candidates
  GROUP BY customer_id
)
