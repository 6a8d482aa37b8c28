-- distinct_domains: expected result over the input tables registered as views.
SELECT domain FROM domains
