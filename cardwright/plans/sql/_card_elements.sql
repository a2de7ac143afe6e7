-- Card elements of every stored line whose body is a JSON object with a cards array (shared CTE text).
parsed_lines AS (
  SELECT feed_id, year, month, day, page, json_extract(body, '$.cards[*]') AS cards
  FROM raw_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.cards') = 'ARRAY' ELSE false END
),
card_elements AS (
  SELECT feed_id, year, month, day, page,
         unnest(generate_series(0, len(cards) - 1)) AS pos, unnest(cards) AS card
  FROM parsed_lines
),
curated_cards AS (
  SELECT feed_id, year, month, day, page, CAST(pos AS INTEGER) AS pos,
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
