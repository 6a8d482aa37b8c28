-- distinct_handles: expected result over the input tables registered as views.
SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM product_details
