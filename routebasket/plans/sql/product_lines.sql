SELECT * FROM batch_rows WHERE sku IS NOT NULL
