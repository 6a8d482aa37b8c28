-- request_urls: expected result over the input tables registered as views.
SELECT domain, url, 'https' AS kind, 'https://www.' || url AS request_url FROM sample
UNION ALL SELECT domain, url, 'http', 'http://www.' || url FROM sample
UNION ALL SELECT domain, NULL, 'sitemap', 'https://' || domain || '/sitemap.xml' FROM domains
