WITH {card_elements}
SELECT year || '/' || month || '/' || day AS folder, name, subtypes, text, flavor, artist, multiverseid, imageUrl
FROM curated_cards
