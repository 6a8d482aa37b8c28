-- mapping_snapshot_history: expected result over the input tables registered as views.
SELECT '2026-11-10' AS run_date,
       count(*) FILTER (WHERE a.id IS NOT NULL) AS n_ids,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NULL) AS n_added,
       count(*) FILTER (WHERE b.id IS NOT NULL AND a.id IS NULL) AS n_removed,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND a.url IS DISTINCT FROM b.url) AS n_changed
FROM best_previous b FULL JOIN week1 a ON a.id = b.id
UNION ALL
SELECT '2026-11-17' AS run_date,
       count(*) FILTER (WHERE a.id IS NOT NULL) AS n_ids,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NULL) AS n_added,
       count(*) FILTER (WHERE b.id IS NOT NULL AND a.id IS NULL) AS n_removed,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND a.url IS DISTINCT FROM b.url) AS n_changed
FROM week1 b FULL JOIN week2 a ON a.id = b.id
UNION ALL
SELECT '2026-11-24' AS run_date,
       count(*) FILTER (WHERE a.id IS NOT NULL) AS n_ids,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NULL) AS n_added,
       count(*) FILTER (WHERE b.id IS NOT NULL AND a.id IS NULL) AS n_removed,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND a.url IS DISTINCT FROM b.url) AS n_changed
FROM week2 b FULL JOIN week3 a ON a.id = b.id
UNION ALL
SELECT '2026-12-01' AS run_date,
       count(*) FILTER (WHERE a.id IS NOT NULL) AS n_ids,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NULL) AS n_added,
       count(*) FILTER (WHERE b.id IS NOT NULL AND a.id IS NULL) AS n_removed,
       count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND a.url IS DISTINCT FROM b.url) AS n_changed
FROM week3 b FULL JOIN week4 a ON a.id = b.id
