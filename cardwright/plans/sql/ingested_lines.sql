WITH {response_facts}
SELECT * FROM ingested
