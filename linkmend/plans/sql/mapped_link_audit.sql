-- mapped_link_audit: expected result over the input tables registered as views.
WITH links AS (
    SELECT *, CASE WHEN contains(id, '_') THEN regexp_replace(id, '_[^_]*$', '') END AS domain
    FROM refreshed WHERE url IS NOT NULL
)
SELECT id, url, startdate, enddate, domain,
       CASE WHEN EXISTS (SELECT 1 FROM all_crawl c WHERE c.domain = links.domain AND c.url = links.url) THEN 'listed'
            WHEN domain IN (SELECT domain FROM all_crawl)
             AND domain IN (SELECT domain FROM outcomes GROUP BY domain HAVING bool_and(outcome = 'ok')) THEN 'delisted'
            ELSE 'unknown' END AS state
FROM links
