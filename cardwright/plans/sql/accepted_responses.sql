WITH {response_facts}
SELECT feed_id, run_date, page, response_id, attempt, url, status, body, n_cards FROM accepted
