-- product_catalog: expected result over the input tables registered as views.
SELECT id, producthandle, domain FROM catalog
