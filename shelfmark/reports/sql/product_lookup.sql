SELECT * FROM products WHERE asin = '0412730953'
