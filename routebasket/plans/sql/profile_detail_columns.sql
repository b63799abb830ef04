SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM recommendation_detail)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
