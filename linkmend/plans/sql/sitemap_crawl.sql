-- sitemap_crawl: expected result over the input tables registered as views.
SELECT domain, child_pos, loc_pos, url FROM all_crawl
