-- link_candidates: expected result over the input tables registered as views.
WITH all_candidates AS (
    SELECT domain, url, regexp_extract(url, '[^/]*$') AS producthandle FROM all_crawl
)
SELECT domain, url, producthandle FROM all_candidates
