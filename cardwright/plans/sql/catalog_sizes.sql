WITH {response_facts},
complete AS (SELECT feed_id, run_date, total FROM crawl_status WHERE status = 'complete'),
before AS (
  SELECT *, lag(run_date) OVER w AS previous_date, lag(total) OVER w AS previous_total FROM complete
  WINDOW w AS (PARTITION BY feed_id ORDER BY run_date))
SELECT feed_id, run_date, total, previous_date, previous_total, total - previous_total AS change,
  coalesce(total < previous_total, false) AS shrunk
FROM before
