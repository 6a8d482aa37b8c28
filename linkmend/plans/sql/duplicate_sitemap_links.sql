-- duplicate_sitemap_links: expected result over the input tables registered as views.
SELECT domain, url, count(*) AS n_listed, min(struct_pack(child_pos := child_pos, loc_pos := loc_pos)).child_pos AS first_child_pos,
       min(struct_pack(child_pos := child_pos, loc_pos := loc_pos)).loc_pos AS first_loc_pos
FROM all_crawl GROUP BY domain, url HAVING count(*) >= 2
