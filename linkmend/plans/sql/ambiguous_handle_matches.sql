-- ambiguous_handle_matches: expected result over the input tables registered as views.
SELECT 'id' AS side, id AS value, count(DISTINCT url) AS n_other FROM (SELECT DISTINCT id, url FROM matches)
GROUP BY id HAVING count(DISTINCT url) >= 2
UNION ALL
SELECT 'url', url, count(DISTINCT id) FROM (SELECT DISTINCT id, url FROM matches)
GROUP BY url HAVING count(DISTINCT id) >= 2
