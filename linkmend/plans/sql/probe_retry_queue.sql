-- probe_retry_queue: expected result over the input tables registered as views.
SELECT domain, url, 'https://www.' || url AS https_request, 'http://www.' || url AS http_request
FROM verdicts WHERE https_status IS NULL AND http_status IS NULL
