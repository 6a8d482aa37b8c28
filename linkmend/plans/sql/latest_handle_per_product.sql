-- latest_handle_per_product: expected result over the input tables registered as views.
SELECT id, producthandle, seen_at FROM (
    SELECT domain || '_' || productid AS id, producthandle, seen_at,
           row_number() OVER (PARTITION BY domain || '_' || productid
                              ORDER BY seen_at DESC, ingested_at DESC NULLS LAST, producthandle) AS rn
    FROM (SELECT *, coalesce(
              CASE WHEN regexp_matches(createdat, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z$')
                   THEN try_strptime(createdat, '%Y-%m-%dT%H:%M:%S.%gZ') END,
              CASE WHEN regexp_matches(createdat, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN try_strptime(createdat, '%Y-%m-%d %H:%M:%S') END,
              created_date::TIMESTAMP) AS seen_at
          FROM dated WHERE created_date IS NOT NULL AND domain IS NOT NULL AND productid IS NOT NULL AND producthandle IS NOT NULL))
WHERE rn = 1
