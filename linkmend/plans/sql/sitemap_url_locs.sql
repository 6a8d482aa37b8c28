-- sitemap_url_locs: expected result over the input tables registered as views.
SELECT request_url, pos AS loc_pos, loc AS url FROM locs WHERE status = 200 AND kind = 'urlset'
