-- handle_lists: expected result over the input tables registered as views.
SELECT domain || '_' || productid AS id,
       coalesce(array_to_string(list_sort(list(producthandle) FILTER (WHERE producthandle IS NOT NULL)), ', '), '') AS producthandles,
       domain
FROM product_details GROUP BY 1, domain
