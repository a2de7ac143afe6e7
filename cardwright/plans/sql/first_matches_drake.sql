SELECT * FROM published_cards
WHERE regexp_matches(name, 'drake', 'i') OR regexp_matches(text, 'drake', 'i') OR regexp_matches(artist, 'drake', 'i')
ORDER BY _id LIMIT 20
