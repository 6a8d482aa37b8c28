-- probe_status_breakdown: expected result over the input tables registered as views.
SELECT domain, https_status, http_status, bool_or(is_broken) AS is_broken, count(*) AS n_urls
FROM verdicts GROUP BY domain, https_status, http_status
