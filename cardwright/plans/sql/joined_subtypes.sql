WITH {card_elements}
SELECT feed_id, year, month, day, page, pos, subtypes FROM curated_cards
