SELECT feed_id, year, month, day, page,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.cards') = 'ARRAY' ELSE false END, false) AS parsed,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.cards') = 'ARRAY' ELSE false END
            THEN CAST(json_array_length(body, '$.cards') AS INTEGER) END AS n_cards
FROM raw_pages
