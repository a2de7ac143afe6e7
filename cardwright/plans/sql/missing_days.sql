WITH stored AS (
  SELECT DISTINCT feed_id, make_date(year::INT, month::INT, day::INT) AS d FROM raw_pages
), calendar AS (
  SELECT f.feed_id, CAST(g.d AS DATE) AS missing_date
  FROM feeds f, (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM stored) g
)
SELECT c.feed_id, c.missing_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.feed_id = c.feed_id AND s.d = c.missing_date)
