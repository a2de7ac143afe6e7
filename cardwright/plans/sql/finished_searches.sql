WITH requests AS (SELECT DISTINCT session_id, ts, search_param AS term FROM search_log),
before AS (
  SELECT *, lag(term) OVER w AS previous FROM requests
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, term NULLS FIRST)),
numbered AS (
  SELECT *, sum(CASE WHEN previous <> '' AND length(term) > length(previous) AND starts_with(term, previous) THEN 0 ELSE 1 END)
    OVER (PARTITION BY session_id ORDER BY ts, term NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
  FROM before)
SELECT session_id, max(ts) AS finished_at, arg_max(term, length(term)) AS term, min(ts) AS started_at, count(*) AS requests
FROM numbered WHERE term <> '' GROUP BY session_id, run
