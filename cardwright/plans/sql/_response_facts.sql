-- Header facts and the accepted response of every page (shared CTE text).
header_names AS (
  SELECT response_id, unnest(map_keys(headers)) AS k, unnest(map_values(headers)) AS v FROM api_responses
), headers_picked AS (
  SELECT response_id,
         arg_min(v, k) FILTER (WHERE lower(k) = 'count') AS count_text,
         arg_min(v, k) FILTER (WHERE lower(k) = 'total-count') AS total_text,
         arg_min(v, k) FILTER (WHERE lower(k) = 'link') AS link
  FROM header_names GROUP BY response_id
), facts AS (
  SELECT r.*,
         CASE WHEN regexp_matches(trim(h.count_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.count_text) AS BIGINT) END AS count,
         CASE WHEN regexp_matches(trim(h.total_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.total_text) AS BIGINT) END AS total_count,
         h.link,
         coalesce(r.status BETWEEN 200 AND 299, false) AS ok_status,
         coalesce(CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' AND json_type(r.body, '$.cards') = 'ARRAY' ELSE false END, false) AS parsed
  FROM api_responses r LEFT JOIN headers_picked h USING (response_id)
), links AS (
  SELECT response_id,
         list_transform(regexp_extract_all(link, '<[^>]*>[^<]*?;\s*rel\s*=\s*"?[^",;\s]*'),
                        lambda e: {'url': regexp_extract(e, '<([^>]*)>', 1),
                              'rel': lower(regexp_extract(e, 'rel\s*=\s*"?([^",;\s]*)', 1))}) AS entries
  FROM facts
), link_urls AS (
  SELECT response_id,
         list_filter(entries, lambda e: e.rel = 'next')[1].url AS next_url,
         list_filter(entries, lambda e: e.rel = 'last')[1].url AS last_url
  FROM links
), ranked AS (
  SELECT f.*, l.next_url, l.last_url, f.ok_status AND f.parsed AS usable,
         CASE WHEN f.parsed THEN CAST(json_array_length(f.body, '$.cards') AS INTEGER) END AS n_cards,
         row_number() OVER (PARTITION BY f.feed_id, f.run_date, f.page
                            ORDER BY (f.ok_status AND f.parsed) DESC, f.attempt, f.response_id) AS rn
  FROM facts f JOIN link_urls l USING (response_id)
), accepted AS (
  SELECT * FROM ranked WHERE usable AND rn = 1
), status AS (
  SELECT c.feed_id, c.run_date, c.last_page, c.attempts,
         coalesce(a.pages, 0) AS pages, a.pages_from_one, a.cards, a.total, a.counted, a.counts_ok,
         a.without_next, a.last_without_next
  FROM (SELECT feed_id, run_date, max(page) AS last_page, count(*) AS attempts FROM api_responses GROUP BY ALL) c
  LEFT JOIN (SELECT feed_id, run_date, count(*) AS pages, count(*) FILTER (WHERE page >= 1) AS pages_from_one,
                    sum(n_cards) AS cards, arg_max(total_count, page) AS total, sum(count) AS counted,
                    bool_and(coalesce(count = n_cards, false)) AS counts_ok,
                    count(*) FILTER (WHERE next_url IS NULL) AS without_next,
                    arg_max(next_url IS NULL, page) AS last_without_next
             FROM accepted GROUP BY ALL) a USING (feed_id, run_date)
), crawl_status AS (
  SELECT feed_id, run_date,
         CASE WHEN reason IS NULL THEN 'complete' ELSE 'failed' END AS status, reason,
         CAST(pages AS INTEGER) AS pages, CAST(cards AS BIGINT) AS cards, CAST(total AS BIGINT) AS total,
         CAST(attempts AS INTEGER) AS attempts
  FROM (SELECT *, CASE WHEN coalesce(pages_from_one, 0) <> last_page THEN 'missing_page'
                       WHEN NOT coalesce(counts_ok, false) THEN 'count_mismatch'
                       WHEN NOT (without_next = 1 AND coalesce(last_without_next, false)) THEN 'link_mismatch'
                       WHEN NOT coalesce(counted = total, false) THEN 'total_mismatch' END AS reason
        FROM status)
), ingested AS (
  SELECT a.feed_id, strftime(a.run_date, '%Y') AS year, strftime(a.run_date, '%m') AS month,
         strftime(a.run_date, '%d') AS day, a.page, a.body
  FROM accepted a JOIN crawl_status s USING (feed_id, run_date) WHERE s.status = 'complete'
)
