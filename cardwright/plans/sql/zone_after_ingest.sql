WITH {response_facts}
SELECT r.feed_id, r.year, r.month, r.day, r.page, r.body FROM raw_pages r
WHERE NOT EXISTS (SELECT 1 FROM ingested i WHERE i.feed_id = r.feed_id AND i.year = r.year
                  AND i.month = r.month AND i.day = r.day)
UNION ALL
SELECT * FROM ingested
