-- fuzzy_match_precision: expected result over the input tables registered as views.
WITH rights AS (
    SELECT DISTINCT c.id, k.url FROM catalog c JOIN all_crawl k
      ON c.domain = k.domain AND c.producthandle = regexp_extract(k.url, '[^/]*$')
),
tokens AS (
    SELECT row_number() OVER () AS rid, c.id, c.domain, c.producthandle AS t1,
           regexp_extract(c.id, '[^_]*$') AS t2, regexp_extract(p.url, '[^/]*$') AS t3
    FROM catalog c JOIN shop_products p ON p.id = c.id
),
firsts AS (
    SELECT t.id, min(struct_pack(child_pos := k.child_pos, loc_pos := k.loc_pos, url := k.url)).url AS url
    FROM tokens t JOIN all_crawl k ON k.domain = t.domain
    WHERE contains(k.url, t.t1) OR contains(k.url, t.t2) OR contains(k.url, t.t3)
    GROUP BY t.rid, t.id
),
compared AS (
    SELECT DISTINCT id, url FROM firsts WHERE id IN (SELECT id FROM rights)
)
SELECT CASE WHEN contains(c.id, '_') THEN regexp_replace(c.id, '_[^_]*$', '') END AS domain,
       count(*) AS n_compared, count(r.id) AS n_right, count(r.id)::DOUBLE / count(*) AS right_share
FROM compared c LEFT JOIN rights r ON r.id = c.id AND r.url = c.url
GROUP BY 1
