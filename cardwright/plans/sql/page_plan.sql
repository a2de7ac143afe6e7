WITH {response_facts}
SELECT a.feed_id, a.run_date, CAST(g.page AS INTEGER) AS page,
       replace(f.url_template, '{page}', CAST(g.page AS VARCHAR)) AS url
FROM accepted a JOIN feeds f USING (feed_id),
     LATERAL (SELECT unnest(generate_series(1, (a.total_count + f.page_size - 1) // f.page_size)) AS page) g
WHERE a.page = 1 AND a.total_count IS NOT NULL AND f.url_template IS NOT NULL AND f.page_size > 0
