-- recent_details: expected result over the input tables registered as views.
SELECT domain, productid, producthandle, createdat, created_date FROM dated WHERE created_date >= DATE '2026-11-24'
