-- shop_products_validation: expected result over the input tables registered as views.
SELECT id, domain, url,
       CASE WHEN url IS NULL THEN 'null_url' WHEN domain IS NULL THEN 'null_domain' ELSE 'id_domain_mismatch' END AS reason
FROM shop_products
WHERE url IS NULL OR domain IS NULL OR NOT starts_with(id, domain || '_')
