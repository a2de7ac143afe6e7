WITH {response_facts}
SELECT * FROM crawl_status
