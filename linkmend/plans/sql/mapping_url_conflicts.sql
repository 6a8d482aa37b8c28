-- mapping_url_conflicts: expected result over the input tables registered as views.
SELECT url, count(DISTINCT id) AS n_ids, array_to_string(list_sort(list(DISTINCT id)), ', ') AS ids
FROM refreshed WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT id) >= 2
