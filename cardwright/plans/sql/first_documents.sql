SELECT * FROM published_cards
WHERE name IS NOT NULL OR text IS NOT NULL OR artist IS NOT NULL
ORDER BY _id LIMIT 20
