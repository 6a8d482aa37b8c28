-- crawl_row_quarantine: expected result over the input tables registered as views.
SELECT domain, productid, producthandle, createdat, ingested_at,
       CASE WHEN domain IS NULL THEN 'null_domain' WHEN productid IS NULL THEN 'null_productid' ELSE 'bad_createdat' END AS reason
FROM dated WHERE domain IS NULL OR productid IS NULL OR created_date IS NULL
