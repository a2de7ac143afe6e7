WITH {card_elements}
SELECT * FROM curated_cards
