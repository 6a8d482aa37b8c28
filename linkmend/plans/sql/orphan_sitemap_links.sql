-- orphan_sitemap_links: expected result over the input tables registered as views.
SELECT DISTINCT domain, url, producthandle FROM candidates k
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.domain = k.domain AND c.producthandle = k.producthandle)
