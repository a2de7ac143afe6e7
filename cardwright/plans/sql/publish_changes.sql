-- Documents kept, updated, deleted and inserted when the latest stored day replaces the served collection.
WITH {card_elements},
keyed AS (
  SELECT concat_ws('-', feed_id, year || '-' || month || '-' || day, page, pos) AS _id,
         name, subtypes, text, flavor, artist, multiverseid, imageUrl
  FROM curated_cards
  WHERE (year, month, day) = (SELECT max((year, month, day)) FROM raw_pages)
), fresh AS (
  SELECT _id, min((name, subtypes, text, flavor, artist, multiverseid, imageUrl)) AS c FROM keyed GROUP BY _id
), served AS (
  SELECT _id, (name, subtypes, text, flavor, artist, multiverseid, imageUrl) AS c FROM published_cards
), same AS (
  SELECT _id, CASE WHEN s.c IS NOT DISTINCT FROM f.c THEN 'kept' ELSE 'updated' END AS change, f.c AS c
  FROM served s JOIN fresh f USING (_id)
), a AS (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY _id) AS n FROM served WHERE _id NOT IN (SELECT _id FROM same)
), b AS (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY _id) AS n FROM fresh WHERE _id NOT IN (SELECT _id FROM same)
), changes AS (
  SELECT * FROM same
  UNION ALL
  SELECT coalesce(a._id, b._id), CASE WHEN b._id IS NULL THEN 'deleted' WHEN a._id IS NULL THEN 'inserted' ELSE 'kept' END,
         CASE WHEN a._id IS NULL THEN b.c ELSE a.c END
  FROM a FULL OUTER JOIN b ON a.c IS NOT DISTINCT FROM b.c AND a.n = b.n
)
SELECT _id, change, c[1] AS name, c[2] AS subtypes, c[3] AS text, c[4] AS flavor, c[5] AS artist, c[6] AS multiverseid,
       c[7] AS imageUrl
FROM changes
