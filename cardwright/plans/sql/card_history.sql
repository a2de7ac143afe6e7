WITH {card_elements},
days AS (
  SELECT feed_id, d, row_number() OVER (PARTITION BY feed_id ORDER BY d) AS n, d = max(d) OVER (PARTITION BY feed_id) AS latest
  FROM (SELECT DISTINCT feed_id, make_date(year::INT, month::INT, day::INT) AS d FROM raw_pages)
), copies AS (
  SELECT feed_id, make_date(year::INT, month::INT, day::INT) AS d, name, subtypes, text, flavor, artist, multiverseid, imageUrl,
         count(*) AS copies
  FROM curated_cards GROUP BY ALL
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY feed_id, name, subtypes, text, flavor, artist, multiverseid, imageUrl, copies
                                   ORDER BY n) AS run
  FROM copies JOIN days USING (feed_id, d)
)
SELECT feed_id, min(d) AS first_day, max(d) AS last_day, copies, bool_or(latest) AS current,
       name, subtypes, text, flavor, artist, multiverseid, imageUrl
FROM runs GROUP BY feed_id, copies, run, name, subtypes, text, flavor, artist, multiverseid, imageUrl
