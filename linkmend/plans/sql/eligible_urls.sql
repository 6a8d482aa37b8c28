-- eligible_urls: expected result over the input tables registered as views.
SELECT url, domain FROM eligible
