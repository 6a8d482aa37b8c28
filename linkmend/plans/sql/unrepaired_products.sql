-- unrepaired_products: expected result over the input tables registered as views.
WITH working AS (
    SELECT DISTINCT p.id FROM shop_products p
    LEFT JOIN answers hs ON hs.request_url = 'https://www.' || p.url
    LEFT JOIN answers hp ON hp.request_url = 'http://www.' || p.url
    WHERE p.url IS NOT NULL AND NOT coalesce((hs.status IS NULL OR hs.status BETWEEN 400 AND 599)
                                             AND (hp.status IS NULL OR hp.status = 404), false)
),
listed AS (
    SELECT domain, url, regexp_extract(url, '[^/]*$') AS producthandle FROM all_crawl
),
lost AS (
    SELECT DISTINCT id FROM shop_products
    WHERE id NOT IN (SELECT id FROM working) AND id NOT IN (SELECT id FROM refreshed WHERE url IS NOT NULL)
),
known AS (
    SELECT * FROM catalog WHERE domain IS NOT NULL AND producthandle IS NOT NULL
),
fully_read AS (
    SELECT domain FROM outcomes GROUP BY domain HAVING bool_and(outcome = 'ok')
    INTERSECT SELECT domain FROM all_crawl
)
SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM known) THEN 'not_in_catalog'
            WHEN id IN (SELECT k.id FROM known k JOIN listed l ON k.domain = l.domain AND k.producthandle = l.producthandle) THEN 'shop_not_flagged'
            WHEN id IN (SELECT id FROM known WHERE domain NOT IN (SELECT domain FROM fully_read)) THEN 'sitemap_not_read'
            ELSE 'not_listed' END AS reason
FROM lost
