-- unanswered_probe_urls: expected result over the input tables registered as views.
SELECT url, domain, EXISTS (SELECT 1 FROM probe_responses p
                            WHERE p.request_url IN ('https://www.' || v.url, 'http://www.' || v.url)) AS answered_row
FROM verdicts v WHERE https_status IS NULL AND http_status IS NULL
