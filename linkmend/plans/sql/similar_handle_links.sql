-- similar_handle_links: expected result over the input tables registered as views.
WITH wanted AS (
    SELECT id, domain, producthandle,
           list_distinct(list_filter(regexp_split_to_array(lower(producthandle), '[- \t\r\n]'), lambda w: w <> '')) AS words
    FROM catalog
    WHERE producthandle IS NOT NULL AND domain IN (SELECT domain FROM flagged) AND id NOT IN (SELECT id FROM matches)
),
unclaimed AS (
    SELECT DISTINCT domain, url, list_distinct(list_filter(regexp_split_to_array(lower(producthandle), '[- \t\r\n]'), lambda w: w <> '')) AS words
    FROM candidates k
    WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.domain = k.domain AND c.producthandle = k.producthandle)
),
pairs AS (
    SELECT w.id, w.domain, w.producthandle, u.url,
           len(list_intersect(w.words, u.words))::DOUBLE / len(list_distinct(list_concat(w.words, u.words))) AS similarity
    FROM wanted w JOIN unclaimed u ON u.domain = w.domain AND len(w.words) > 0 AND len(u.words) > 0
)
SELECT id, domain, producthandle, url, similarity FROM pairs WHERE similarity >= 0.75
QUALIFY row_number() OVER (PARTITION BY id, domain ORDER BY similarity DESC,
    CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
         WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END, url, producthandle) = 1
