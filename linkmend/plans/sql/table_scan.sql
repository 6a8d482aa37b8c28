-- table_scan: expected result over the input tables registered as views.
SELECT id, domain, url FROM shop_products
