WITH {response_facts}
SELECT * FROM ingested
WHERE make_date(year::INT, month::INT, day::INT) = (SELECT max(run_date) FROM api_responses)
