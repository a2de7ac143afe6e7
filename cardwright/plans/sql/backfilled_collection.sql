-- The served collection after catching up every run date: the cards of the latest run date that has a
-- complete crawl, or the previous collection when no crawl is complete.
WITH {response_facts},
target AS (SELECT max(run_date) AS d FROM crawl_status WHERE status = 'complete'),
parsed_lines AS (
  SELECT feed_id, year, month, day, page, json_extract(body, '$.cards[*]') AS cards FROM ingested
  WHERE make_date(year::INT, month::INT, day::INT) = (SELECT d FROM target)
),
card_elements AS (
  SELECT feed_id, year, month, day, page,
         unnest(generate_series(0, len(cards) - 1)) AS pos, unnest(cards) AS card
  FROM parsed_lines
),
docs AS (
  SELECT concat_ws('-', feed_id, year || '-' || month || '-' || day, page, pos) AS _id,
         coalesce(json_extract_string(card, '$.name'), '') AS name,
         coalesce(array_to_string(list_filter(CAST(json_extract(card, '$.subtypes') AS VARCHAR[]),
                                              lambda x: x IS NOT NULL), ', '), '') AS subtypes,
         coalesce(json_extract_string(card, '$.text'), '') AS text,
         coalesce(json_extract_string(card, '$.flavor'), '') AS flavor,
         coalesce(json_extract_string(card, '$.artist'), '') AS artist,
         coalesce(json_extract_string(card, '$.multiverseid'), '') AS multiverseid,
         coalesce(json_extract_string(card, '$.imageUrl'), '') AS imageUrl
  FROM card_elements
)
SELECT * FROM docs
UNION ALL
SELECT * FROM published_cards WHERE NOT EXISTS (SELECT 1 FROM docs)
