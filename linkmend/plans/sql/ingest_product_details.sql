-- ingest_product_details: expected result over the input tables registered as views.
SELECT domain || '_' || productid AS id, domain, productid, producthandle, created_date, ingested_at
FROM dated WHERE domain IS NOT NULL AND productid IS NOT NULL AND created_date IS NOT NULL
