-- append_new_mappings: expected result over the input tables registered as views.
SELECT m.id, m.url, '2026-11-24' AS startdate, '2026-12-01' AS enddate FROM matches m
WHERE NOT EXISTS (SELECT 1 FROM url_mapping p WHERE p.id = m.id)
  AND NOT EXISTS (SELECT 1 FROM url_mapping p WHERE p.url = m.url)
