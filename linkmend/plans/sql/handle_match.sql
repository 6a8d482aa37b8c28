-- handle_match: expected result over the input tables registered as views.
SELECT id, url FROM matches
