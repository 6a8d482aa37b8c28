-- fetch_sitemap_documents: expected result over the input tables registered as views.
SELECT d.domain, 'https://' || d.domain || '/sitemap.xml' AS request_url, s.status, s.body
FROM domains d LEFT JOIN sitemap_docs s ON s.request_url = 'https://' || d.domain || '/sitemap.xml'
