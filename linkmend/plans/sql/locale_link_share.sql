-- locale_link_share: expected result over the input tables registered as views.
SELECT domain, CASE WHEN contains(url, 'en-us') THEN 1 WHEN contains(url, 'us-en') THEN 2
                WHEN contains(url, 'us/en') THEN 3 WHEN contains(url, 'en/us') THEN 4 ELSE 5 END AS locale_rank, count(*) AS n_links FROM all_crawl GROUP BY 1, 2
