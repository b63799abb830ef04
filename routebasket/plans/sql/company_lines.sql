SELECT * FROM product_lines WHERE company = 30
