-- stream_daily_crawl_counts: expected result over the input tables registered as views.
SELECT domain, created_date, count(*) AS n_rows FROM dated
WHERE created_date IS NOT NULL AND ingested_at <= (created_date + INTERVAL 4 DAY)
GROUP BY domain, created_date
