WITH lines AS (
  SELECT feed_id, year, month, day, page, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.cards') = 'ARRAY' ELSE false END, false) AS parsed
  FROM raw_pages
), counted AS (
  SELECT *, CASE WHEN parsed THEN json_array_length(body, '$.cards') END AS n,
         CASE WHEN parsed THEN len(list_filter(json_extract(body, '$.cards[*]'), lambda e: json_type(e) = 'NULL')) END AS nulls
  FROM lines
)
SELECT feed_id, year, month, day,
       count(*) AS lines,
       count(*) FILTER (WHERE parsed) AS parsed_lines,
       count(*) FILTER (WHERE NOT parsed) AS bad_lines,
       count(*) FILTER (WHERE parsed AND n = 0) AS empty_pages,
       coalesce(sum(n), 0)::BIGINT AS cards,
       coalesce(sum(nulls), 0)::BIGINT AS null_cards,
       count(*) - count(DISTINCT (page, body)) AS repeated_lines,
       count(DISTINCT page) AS pages
FROM counted GROUP BY ALL
