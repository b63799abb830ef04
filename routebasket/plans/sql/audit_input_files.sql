SELECT file_key, size_bytes,
  timezone('America/Lima', last_modified)::DATE AS modified_on,
  size_bytes = 0 AS is_empty,
  size_bytes < 1024 AS is_small,
  modified_on <> DATE '2024-05-16' AS is_stale,
  NOT (is_empty OR is_small OR is_stale) AS passed
FROM landing_files
WHERE NOT ends_with(file_key, '/')
