-- unmatched_catalog_products: expected result over the input tables registered as views.
SELECT id, domain, coalesce(array_to_string(list_sort(list(DISTINCT producthandle) FILTER (WHERE producthandle IS NOT NULL)), ', '), '') AS handles
FROM catalog
WHERE domain IN (SELECT domain FROM flagged) AND id NOT IN (SELECT id FROM matches)
GROUP BY id, domain
