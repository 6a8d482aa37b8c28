-- catalog_handle_conflicts: expected result over the input tables registered as views.
SELECT domain, producthandle, count(DISTINCT id) AS n_ids, array_to_string(list_sort(list(DISTINCT id)), ', ') AS ids
FROM catalog WHERE domain IS NOT NULL AND producthandle IS NOT NULL
GROUP BY domain, producthandle HAVING count(DISTINCT id) >= 2
