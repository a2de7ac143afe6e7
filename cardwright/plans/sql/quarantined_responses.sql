WITH {response_facts}
SELECT response_id, feed_id, run_date, page, status,
       CASE WHEN NOT ok_status THEN 'http_status' WHEN NOT parsed THEN 'bad_body' ELSE 'duplicate' END AS reason
FROM ranked WHERE NOT (usable AND rn = 1)
