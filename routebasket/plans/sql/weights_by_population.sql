WITH volumes AS (
  SELECT population, subtrade, category, sum(coalesce(cases, 0))::DECIMAL(28, 4) AS volume
  FROM lines_by_population
  WHERE subtrade IS NOT NULL AND category IS NOT NULL
  GROUP BY ALL
), spreads AS (
  SELECT population, subtrade, count(*) AS categories, list(volume ORDER BY volume DESC)[4] AS fourth,
    stddev_pop(volume) / nullif(avg(volume), 0) AS variation
  FROM volumes
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY population, subtrade ORDER BY volume DESC, category)::INT AS volume_rank
  FROM volumes
)
SELECT population, subtrade, category, volume, volume_rank, variation,
  CASE
    WHEN categories <= 5 THEN volume_rank
    WHEN volume_rank <= 4 THEN [1, 1, 2, 2][volume_rank]
    WHEN volume * CASE WHEN variation <= 1.2 THEN 4 ELSE 2 END >= fourth THEN 3
    ELSE volume_rank + 2
  END AS weight
FROM ranked
JOIN spreads USING (population, subtrade)
