SELECT DISTINCT sku, description FROM product_master WHERE status = 'A' AND instance = 'MX'
