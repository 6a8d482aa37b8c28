-- handle_rename_history: expected result over the input tables registered as views.
SELECT id, producthandle, first_seen, last_seen, n_rows FROM (
    SELECT domain || '_' || productid AS id, producthandle, min(created_date) AS first_seen,
           max(created_date) AS last_seen, count(*) AS n_rows,
           count(*) OVER (PARTITION BY domain || '_' || productid) AS n_handles
    FROM dated WHERE created_date IS NOT NULL AND domain IS NOT NULL AND productid IS NOT NULL AND producthandle IS NOT NULL GROUP BY 1, 2)
WHERE n_handles >= 2
