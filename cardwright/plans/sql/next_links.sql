WITH {response_facts}
SELECT response_id, next_url, last_url FROM link_urls
