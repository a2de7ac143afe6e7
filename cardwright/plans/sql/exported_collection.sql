-- The served collection after exporting the latest stored day: one document per id, the one whose seven
-- fields sort lowest when a line was stored twice; the previous collection if the day has no cards.
WITH {card_elements},
keyed AS (
  SELECT concat_ws('-', feed_id, year || '-' || month || '-' || day, page, pos) AS _id,
         name, subtypes, text, flavor, artist, multiverseid, imageUrl
  FROM curated_cards
  WHERE (year, month, day) = (SELECT max((year, month, day)) FROM raw_pages)
), flat AS (
  SELECT _id, name, subtypes, text, flavor, artist, multiverseid, imageUrl FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY name, subtypes, text, flavor, artist,
                                 multiverseid, imageUrl) AS rn FROM keyed) WHERE rn = 1
)
SELECT * FROM flat
UNION ALL
SELECT * FROM published_cards WHERE NOT EXISTS (SELECT 1 FROM flat)
