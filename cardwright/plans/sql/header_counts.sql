WITH {response_facts}
SELECT response_id, count, total_count FROM facts
