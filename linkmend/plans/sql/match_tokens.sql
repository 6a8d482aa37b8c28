-- match_tokens: expected result over the input tables registered as views.
SELECT c.id, c.domain, c.producthandle AS token_handle, regexp_extract(c.id, '[^_]*$') AS token_id,
       regexp_extract(p.url, '[^/]*$') AS token_old
FROM catalog c JOIN shop_products p ON p.id = c.id
