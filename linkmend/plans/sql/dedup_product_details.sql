-- dedup_product_details: expected result over the input tables registered as views.
SELECT DISTINCT * FROM product_details
