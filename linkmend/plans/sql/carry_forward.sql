-- carry_forward: expected result over the input tables registered as views.
SELECT p.* FROM url_mapping p WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.id = p.id)
