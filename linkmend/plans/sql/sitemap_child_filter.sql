-- sitemap_child_filter: expected result over the input tables registered as views.
SELECT regexp_extract(request_url, '^https://([^/]+)/', 1) AS domain, pos AS child_pos, loc AS child_url
FROM locs WHERE status = 200 AND ends_with(request_url, '/sitemap.xml')
  AND (contains(loc, 'sitemap_products') OR contains(loc, 'sitemap_collections'))
