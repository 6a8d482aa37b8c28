-- crawl_rows_with_mapped_links: expected result over the input tables registered as views.
WITH observed AS (
    SELECT row_number() OVER () AS n, domain || '_' || productid AS id, producthandle, created_date, ingested_at
    FROM dated WHERE domain IS NOT NULL AND productid IS NOT NULL AND created_date IS NOT NULL
)
SELECT o.id, producthandle, created_date, ingested_at, url, startdate, enddate
FROM observed o LEFT JOIN url_mapping m ON m.id = o.id AND m.enddate <= strftime(created_date, '%Y-%m-%d')
QUALIFY row_number() OVER (PARTITION BY n ORDER BY startdate DESC NULLS LAST,
    CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
         WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END,
    url ASC NULLS LAST, enddate DESC) = 1
