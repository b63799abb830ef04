SELECT *
FROM (VALUES ('TÓNICO', 1), ('NÉCTAR', 2), ('SUERO', 2), ('REFRESCO', 2), ('LÁCTEO', 3), ('AGUA NATURAL', 4))
  AS listed (category, weight)
