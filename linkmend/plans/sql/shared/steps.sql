-- Steps that several statements share, each over the input tables or the steps before it.
catalog AS (
    SELECT DISTINCT p.id, h.producthandle, p.domain
    FROM shop_products p
    JOIN (SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM product_details) h
      ON p.id = h.id
),
domains AS (
    SELECT DISTINCT domain FROM catalog WHERE domain IS NOT NULL
),
eligible AS (
    SELECT url, domain FROM shop_products
    WHERE url IS NOT NULL AND domain IN (SELECT domain FROM domains)
),
sample AS (
    SELECT url, domain FROM (
        SELECT url, domain,
               row_number() OVER (PARTITION BY domain ORDER BY md5('42:' || url), url) AS rn
        FROM eligible)
    WHERE rn <= 10
),
answers AS (
    SELECT request_url, max(status) AS status FROM probe_responses GROUP BY request_url
),
probes AS (
    SELECT url, domain, https_status, http_status,
           (https_status IS NULL OR https_status BETWEEN 400 AND 599)
           AND (http_status IS NULL OR http_status = 404) AS is_broken
    FROM (
        SELECT s.url, s.domain, hs.status AS https_status,
               CASE WHEN hs.status IS NULL OR hs.status BETWEEN 400 AND 599 THEN hp.status END AS http_status
        FROM sample s
        LEFT JOIN answers hs ON hs.request_url = 'https://www.' || s.url
        LEFT JOIN answers hp ON hp.request_url = 'http://www.' || s.url)
),
vote AS (
    SELECT domain, count(*) AS n_sampled, count(*) FILTER (WHERE is_broken) AS n_broken,
           count(*) FILTER (WHERE is_broken) >= ceil(count(*) / 2.0) AS needs_fix
    FROM probes GROUP BY domain
),
flagged AS (
    SELECT domain FROM vote WHERE needs_fix
),
docs AS (
    SELECT request_url, status, body,
           CASE WHEN regexp_matches(body, '^\s*(<\?xml[^>]*\?>\s*)?<sitemapindex[\s>/]')
                 AND regexp_matches(body, '(</sitemapindex>|<sitemapindex[^>]*/>)\s*$') THEN 'sitemapindex'
                WHEN regexp_matches(body, '^\s*(<\?xml[^>]*\?>\s*)?<urlset[\s>/]')
                 AND regexp_matches(body, '(</urlset>|<urlset[^>]*/>)\s*$') THEN 'urlset' END AS kind
    FROM sitemap_docs
),
raw_locs AS (
    SELECT request_url, status, kind,
           CASE kind WHEN 'sitemapindex' THEN regexp_extract_all(body, '(?s)<sitemap>\s*<loc>(.*?)</loc>', 1)
                     WHEN 'urlset' THEN regexp_extract_all(body, '(?s)<url>\s*<loc>(.*?)</loc>', 1)
                     ELSE []::VARCHAR[] END AS raw
    FROM docs
),
exploded AS (
    SELECT request_url, status, kind, unnest(range(1, len(raw) + 1)) AS pos, trim(unnest(raw), ' ' || chr(9) || chr(10) || chr(13)) AS r
    FROM raw_locs
),
locs AS (
    SELECT request_url, status, kind, pos::INTEGER AS pos,
           CASE WHEN starts_with(r, '<![CDATA[') THEN trim(regexp_extract(r, '(?s)^<!\[CDATA\[(.*)\]\]>$', 1), ' ' || chr(9) || chr(10) || chr(13))
                ELSE trim(replace(replace(replace(replace(replace(r, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                                  '&apos;', ''''), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13)) END AS loc
    FROM exploded
),
roots AS (
    SELECT d.domain, l.pos AS child_pos, l.loc AS child_url
    FROM flagged d JOIN locs l ON l.request_url = 'https://' || d.domain || '/sitemap.xml' AND l.status = 200
),
children AS (
    SELECT * FROM roots WHERE contains(child_url, 'sitemap_products') OR contains(child_url, 'sitemap_collections')
),
crawl AS (
    SELECT c.domain, c.child_pos, l.pos AS loc_pos, l.loc AS url
    FROM children c JOIN locs l ON l.request_url = c.child_url AND l.status = 200 AND l.kind = 'urlset'
),
candidates AS (
    SELECT domain, url, regexp_extract(url, '[^/]*$') AS producthandle FROM crawl
),
matches AS (
    SELECT c.id, k.url FROM catalog c JOIN candidates k ON c.domain = k.domain AND c.producthandle = k.producthandle
),
best_previous AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM url_mapping)
    WHERE rn = 1
),
dated AS (
    SELECT *, CASE WHEN regexp_matches(createdat, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_strptime(substr(createdat, 1, 10), '%Y-%m-%d')::DATE END AS created_date
    FROM product_details
),
all_roots AS (
    SELECT d.domain, l.pos AS child_pos, l.loc AS child_url
    FROM domains d JOIN locs l ON l.request_url = 'https://' || d.domain || '/sitemap.xml' AND l.status = 200
),
all_children AS (
    SELECT * FROM all_roots WHERE contains(child_url, 'sitemap_products') OR contains(child_url, 'sitemap_collections')
),
all_crawl AS (
    SELECT c.domain, c.child_pos, l.pos AS loc_pos, l.loc AS url
    FROM all_children c JOIN locs l ON l.request_url = c.child_url AND l.status = 200 AND l.kind = 'urlset'
),
stored AS (
    SELECT DISTINCT url, domain FROM shop_products WHERE url IS NOT NULL AND domain IS NOT NULL
),
verdicts AS (
    SELECT url, domain, https_status, http_status,
           (https_status IS NULL OR https_status BETWEEN 400 AND 599)
           AND (http_status IS NULL OR http_status = 404) AS is_broken
    FROM (
        SELECT s.url, s.domain, hs.status AS https_status,
               CASE WHEN hs.status IS NULL OR hs.status BETWEEN 400 AND 599 THEN hp.status END AS http_status
        FROM stored s
        LEFT JOIN answers hs ON hs.request_url = 'https://www.' || s.url
        LEFT JOIN answers hp ON hp.request_url = 'http://www.' || s.url)
),
rate AS (
    SELECT domain, count(*) AS n_urls, count(*) FILTER (WHERE is_broken) AS n_broken,
           (count(*) FILTER (WHERE is_broken))::DOUBLE / count(*) AS broken_share
    FROM verdicts GROUP BY domain
),
staged AS (
    SELECT id, url, '2026-11-24' AS startdate, '2026-12-01' AS enddate FROM matches
    UNION ALL
    SELECT p.id, p.url, p.startdate, p.enddate FROM url_mapping p
    WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.id = p.id)
),
refreshed AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM staged)
    WHERE rn = 1
),
catalog1 AS (
    SELECT DISTINCT p.id, h.producthandle, p.domain FROM shop_products p
    JOIN (SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM dated WHERE created_date < DATE '2026-11-10') h
      ON p.id = h.id
),
matches1 AS (
    SELECT c.id, k.url FROM catalog1 c JOIN candidates k ON c.domain = k.domain AND c.producthandle = k.producthandle
),
staged1 AS (
    SELECT id, url, '2026-11-03' AS startdate, '2026-11-10' AS enddate FROM matches1
    UNION ALL
    SELECT p.id, p.url, p.startdate, p.enddate FROM url_mapping p
    WHERE NOT EXISTS (SELECT 1 FROM matches1 m WHERE m.id = p.id)
),
week1 AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM staged1)
    WHERE rn = 1
),
catalog2 AS (
    SELECT DISTINCT p.id, h.producthandle, p.domain FROM shop_products p
    JOIN (SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM dated WHERE created_date < DATE '2026-11-17') h
      ON p.id = h.id
),
matches2 AS (
    SELECT c.id, k.url FROM catalog2 c JOIN candidates k ON c.domain = k.domain AND c.producthandle = k.producthandle
),
staged2 AS (
    SELECT id, url, '2026-11-10' AS startdate, '2026-11-17' AS enddate FROM matches2
    UNION ALL
    SELECT p.id, p.url, p.startdate, p.enddate FROM week1 p
    WHERE NOT EXISTS (SELECT 1 FROM matches2 m WHERE m.id = p.id)
),
week2 AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM staged2)
    WHERE rn = 1
),
catalog3 AS (
    SELECT DISTINCT p.id, h.producthandle, p.domain FROM shop_products p
    JOIN (SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM dated WHERE created_date < DATE '2026-11-24') h
      ON p.id = h.id
),
matches3 AS (
    SELECT c.id, k.url FROM catalog3 c JOIN candidates k ON c.domain = k.domain AND c.producthandle = k.producthandle
),
staged3 AS (
    SELECT id, url, '2026-11-17' AS startdate, '2026-11-24' AS enddate FROM matches3
    UNION ALL
    SELECT p.id, p.url, p.startdate, p.enddate FROM week2 p
    WHERE NOT EXISTS (SELECT 1 FROM matches3 m WHERE m.id = p.id)
),
week3 AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM staged3)
    WHERE rn = 1
),
catalog4 AS (
    SELECT DISTINCT p.id, h.producthandle, p.domain FROM shop_products p
    JOIN (SELECT DISTINCT domain || '_' || productid AS id, producthandle FROM dated WHERE created_date < DATE '2026-12-01') h
      ON p.id = h.id
),
matches4 AS (
    SELECT c.id, k.url FROM catalog4 c JOIN candidates k ON c.domain = k.domain AND c.producthandle = k.producthandle
),
staged4 AS (
    SELECT id, url, '2026-11-24' AS startdate, '2026-12-01' AS enddate FROM matches4
    UNION ALL
    SELECT p.id, p.url, p.startdate, p.enddate FROM week3 p
    WHERE NOT EXISTS (SELECT 1 FROM matches4 m WHERE m.id = p.id)
),
week4 AS (
    SELECT id, url, startdate, enddate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY startdate DESC,
               CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url ASC NULLS LAST, enddate DESC) AS rn
        FROM staged4)
    WHERE rn = 1
),
needed AS (
    SELECT domain, 'https://' || domain || '/sitemap.xml' AS request_url, 'root' AS kind FROM domains
    UNION
    SELECT DISTINCT domain, child_url, 'child' FROM all_children
),
outcomes AS (
    SELECT n.domain, n.request_url, n.kind,
           CASE WHEN d.request_url IS NULL THEN 'missing' WHEN d.status <> 200 THEN 'http_error'
                WHEN d.kind IS NULL THEN 'unparsable' ELSE 'ok' END AS outcome,
           d.status,
           CASE WHEN d.status = 200 AND d.kind IS NOT NULL THEN
                (SELECT count(*) FROM locs l WHERE l.request_url = n.request_url AND (n.kind = 'root' OR l.kind = 'urlset'))
                ELSE 0 END AS n_locs
    FROM needed n LEFT JOIN docs d ON d.request_url = n.request_url
)
