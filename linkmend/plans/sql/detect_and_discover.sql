-- detect_and_discover: expected result over the input tables registered as views.
SELECT domain, url, producthandle FROM candidates
