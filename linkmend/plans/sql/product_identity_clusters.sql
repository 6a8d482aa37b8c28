-- product_identity_clusters: expected result over the input tables registered as views.
WITH RECURSIVE edges AS (
    SELECT DISTINCT id, url FROM (SELECT id, url FROM matches UNION ALL SELECT id, url FROM url_mapping)
    WHERE url IS NOT NULL
),
reach(id, root) AS (
    SELECT DISTINCT id, id FROM edges
    UNION
    SELECT e2.id, r.root FROM reach r JOIN edges e1 ON e1.id = r.id JOIN edges e2 ON e2.url = e1.url
),
labels AS (
    SELECT id, min(root) AS cluster FROM reach GROUP BY id
)
SELECT l.id, l.cluster,
       (SELECT count(*) FROM labels x WHERE x.cluster = l.cluster) AS n_ids,
       (SELECT count(DISTINCT e.url) FROM edges e JOIN labels x ON x.id = e.id WHERE x.cluster = l.cluster) AS n_urls
FROM labels l
