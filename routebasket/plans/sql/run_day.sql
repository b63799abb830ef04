SELECT DATE '2024-05-16' AS day
