-- daily_crawl_volume: expected result over the input tables registered as views.
SELECT domain, created_date, count(*) AS n_rows, count(DISTINCT productid) AS n_products
FROM dated WHERE created_date IS NOT NULL GROUP BY domain, created_date
