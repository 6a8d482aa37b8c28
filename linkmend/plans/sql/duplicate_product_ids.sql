-- duplicate_product_ids: expected result over the input tables registered as views.
SELECT id, count(*) AS n_rows, count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS n_urls
FROM shop_products GROUP BY id HAVING n_urls >= 2
