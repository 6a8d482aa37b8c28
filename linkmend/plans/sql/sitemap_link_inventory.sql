-- sitemap_link_inventory: expected result over the input tables registered as views.
SELECT d.domain,
       (SELECT count(*) FROM all_children c WHERE c.domain = d.domain) AS n_children,
       (SELECT count(*) FROM all_children c JOIN outcomes o ON o.domain = c.domain AND o.request_url = c.child_url
         AND o.kind = 'child' AND o.outcome = 'ok' WHERE c.domain = d.domain) AS n_children_read,
       (SELECT count(*) FROM all_crawl k WHERE k.domain = d.domain) AS n_links,
       (SELECT count(DISTINCT url) FROM all_crawl k WHERE k.domain = d.domain) AS n_distinct_links
FROM domains d
