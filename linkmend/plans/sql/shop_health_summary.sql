-- shop_health_summary: expected result over the input tables registered as views.
SELECT d.domain, coalesce(r.n_urls, 0) AS n_urls, r.broken_share AS full_broken_share,
       coalesce(v.n_sampled, 0) AS n_sampled, coalesce(v.n_broken, 0) AS n_broken,
       coalesce(v.needs_fix, false) AS needs_fix,
       (SELECT count(*) FROM all_crawl a WHERE a.domain = d.domain) AS n_links,
       cv.n_products, cv.n_mapped, cv.coverage
FROM domains d
LEFT JOIN vote v ON v.domain = d.domain
LEFT JOIN rate r ON r.domain = d.domain
LEFT JOIN (
    SELECT c.domain, count(*) AS n_products, count(*) FILTER (WHERE m.url IS NOT NULL) AS n_mapped,
           (count(*) FILTER (WHERE m.url IS NOT NULL))::DOUBLE / count(*) AS coverage
    FROM (SELECT DISTINCT domain, id FROM catalog WHERE domain IS NOT NULL) c
    LEFT JOIN refreshed m ON m.id = c.id GROUP BY c.domain) cv ON cv.domain = d.domain
