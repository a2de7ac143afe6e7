SELECT feed_id, year, month, day, page, body FROM raw_pages
WHERE (year, month, day) = (SELECT max((year, month, day)) FROM raw_pages)
