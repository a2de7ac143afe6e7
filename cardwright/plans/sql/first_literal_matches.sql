SELECT * FROM published_cards
WHERE contains(lower(name), '+1/+1') OR contains(lower(text), '+1/+1') OR contains(lower(artist), '+1/+1')
ORDER BY _id LIMIT 20
