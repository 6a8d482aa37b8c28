-- mapping_history_timeline: expected result over the input tables registered as views.
SELECT id, url, min(startdate) AS first_start, max(enddate) AS last_end,
       count(DISTINCT (startdate, enddate)) AS n_windows
FROM url_mapping GROUP BY id, url
