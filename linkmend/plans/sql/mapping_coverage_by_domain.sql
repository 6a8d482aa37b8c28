-- mapping_coverage_by_domain: expected result over the input tables registered as views.
SELECT c.domain, count(*) AS n_products, count(*) FILTER (WHERE r.url IS NOT NULL) AS n_mapped,
       count(*) FILTER (WHERE r.startdate = '2026-11-24') AS n_new,
       (count(*) FILTER (WHERE r.url IS NOT NULL))::DOUBLE / count(*) AS coverage
FROM (SELECT DISTINCT domain, id FROM catalog WHERE domain IS NOT NULL) c
LEFT JOIN refreshed r ON r.id = c.id GROUP BY c.domain
