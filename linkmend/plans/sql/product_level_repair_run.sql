-- product_level_repair_run: expected result over the input tables registered as views.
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
found AS (
    SELECT c.id, k.url FROM catalog c JOIN listed k ON c.domain = k.domain AND c.producthandle = k.producthandle
    WHERE c.id NOT IN (SELECT id FROM working)
),
merged AS (
    SELECT id, url, '2026-11-24' AS startdate, '2026-12-01' AS enddate FROM found
    UNION ALL
    SELECT id, url, startdate, enddate FROM url_mapping WHERE id NOT IN (SELECT id FROM found)
)
SELECT id, url, startdate, enddate FROM merged
QUALIFY row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
    CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
         WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) = 1
