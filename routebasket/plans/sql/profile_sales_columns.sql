SELECT batch_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
  count(DISTINCT cell) AS distinct_count
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM sales_extract)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
GROUP BY ALL
