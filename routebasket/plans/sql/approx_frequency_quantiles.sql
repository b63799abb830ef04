SELECT sku, len(f) AS buyers,
  f[(50 * buyers + 99) // 100] AS p50, f[(80 * buyers + 99) // 100] AS p80,
  f[(95 * buyers + 99) // 100] AS p95, f[(99 * buyers + 99) // 100] AS p99
FROM (SELECT sku, list(frequency ORDER BY frequency) AS f FROM purchase_frequency GROUP BY sku)
