-- mapping_changes: expected result over the input tables registered as views.
SELECT coalesce(o.id, n.id) AS id, o.url AS old_url, n.url AS new_url,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.url IS NOT DISTINCT FROM n.url THEN 'same' ELSE 'changed' END AS change
FROM best_previous o FULL JOIN refreshed n ON o.id = n.id
