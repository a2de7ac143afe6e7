WITH {card_elements},
days AS (
  SELECT DISTINCT feed_id, make_date(year::INT, month::INT, day::INT) AS d FROM raw_pages
), pairs AS (
  SELECT feed_id, d, lag(d) OVER (PARTITION BY feed_id ORDER BY d) AS p FROM days
), counts AS (
  SELECT feed_id, make_date(year::INT, month::INT, day::INT) AS d,
         name, subtypes, text, flavor, artist, multiverseid, imageUrl, count(*) AS n
  FROM curated_cards GROUP BY ALL
), cur AS (
  SELECT c.* FROM counts c JOIN pairs x ON x.feed_id = c.feed_id AND x.d = c.d WHERE x.p IS NOT NULL
), prev AS (
  SELECT c.feed_id, x.d, c.name, c.subtypes, c.text, c.flavor, c.artist, c.multiverseid, c.imageUrl, c.n
  FROM counts c JOIN pairs x ON x.feed_id = c.feed_id AND x.p = c.d
), net AS (
  SELECT coalesce(a.feed_id, b.feed_id) AS feed_id, coalesce(a.d, b.d) AS snapshot_date,
         coalesce(a.name, b.name) AS name, coalesce(a.subtypes, b.subtypes) AS subtypes,
         coalesce(a.text, b.text) AS text, coalesce(a.flavor, b.flavor) AS flavor,
         coalesce(a.artist, b.artist) AS artist, coalesce(a.multiverseid, b.multiverseid) AS multiverseid,
         coalesce(a.imageUrl, b.imageUrl) AS imageUrl,
         coalesce(a.n, 0) - coalesce(b.n, 0) AS delta
  FROM cur a FULL OUTER JOIN prev b
    ON a.feed_id = b.feed_id AND a.d = b.d AND a.name = b.name AND a.subtypes = b.subtypes AND a.text = b.text
   AND a.flavor = b.flavor AND a.artist = b.artist AND a.multiverseid = b.multiverseid AND a.imageUrl = b.imageUrl
)
SELECT feed_id, snapshot_date, CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       abs(delta)::BIGINT AS n, name, subtypes, text, flavor, artist, multiverseid, imageUrl
FROM net WHERE delta <> 0
