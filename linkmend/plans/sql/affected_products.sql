-- affected_products: expected result over the input tables registered as views.
SELECT a.id, a.producthandles, a.domain FROM (
    SELECT domain || '_' || productid AS id, domain,
           coalesce(array_to_string(list_sort(list(producthandle) FILTER (WHERE producthandle IS NOT NULL)), ', '), '') AS producthandles
    FROM product_details GROUP BY 1, 2) a
WHERE EXISTS (SELECT 1 FROM shop_products p WHERE p.id = a.id AND p.domain = a.domain)
  AND a.domain IN (SELECT domain FROM candidates)
