SELECT name, subtypes, text, flavor, artist, multiverseid, imageUrl, count(*) AS copies, min(_id) AS first_id
FROM published_cards GROUP BY ALL HAVING count(*) >= 2
