WITH {card_elements}
SELECT * FROM curated_cards
WHERE (year, month, day) = (SELECT max((year, month, day)) FROM raw_pages)
