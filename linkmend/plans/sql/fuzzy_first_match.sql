-- fuzzy_first_match: expected result over the input tables registered as views.
WITH fuzzy_in AS (
    SELECT row_number() OVER () AS rid, c.id, c.domain, c.producthandle AS t1,
           regexp_extract(c.id, '[^_]*$') AS t2, regexp_extract(p.url, '[^/]*$') AS t3
    FROM catalog c JOIN shop_products p ON p.id = c.id
),
fuzzy_hit AS (
    SELECT f.rid, min(struct_pack(child_pos := k.child_pos, loc_pos := k.loc_pos, url := k.url)) AS first
    FROM fuzzy_in f JOIN all_crawl k ON k.domain = f.domain
    WHERE contains(k.url, f.t1) OR contains(k.url, f.t2) OR contains(k.url, f.t3)
    GROUP BY f.rid
)
SELECT f.id, h.first.url AS matched_url, h.first.child_pos AS match_child_pos, h.first.loc_pos AS match_loc_pos
FROM fuzzy_in f LEFT JOIN fuzzy_hit h ON h.rid = f.rid
WHERE f.domain IN (SELECT domain FROM all_crawl)
