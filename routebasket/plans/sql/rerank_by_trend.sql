SELECT * EXCLUDE (dropped_by),
  row_number() OVER (PARTITION BY customer_id ORDER BY trend_rank, model_rank)::INT AS offer_rank
FROM screen_candidates
WHERE dropped_by IS NULL
