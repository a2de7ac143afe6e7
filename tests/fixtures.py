"""Small hand-made inputs: page bodies with absent fields, explicit nulls, a numeric id, a null subtype,
duplicates, a null card, an empty page and a page with no array. All made up for the tests."""

PAGE_BODIES = [
    '{"cards":[{"name":"Ash Drake","subtypes":["Dragon","Spirit"],"text":"{T}: Put a +1/+1 counter on it.\\nFlying",'
    '"flavor":"Born of ember.","artist":"R. Vale","multiverseid":"101","imageUrl":"http://img.example.com/101",'
    '"cmc":4.0,"colors":["Red"],"colorIdentity":["R"]},{"name":"Æther Well","text":"Draw a card.","artist":"I. Drake"},'
    '{"name":"Plain Field","subtypes":[],"text":null,"artist":"R. Vale","multiverseid":103}]}',
    '{"cards":[{"name":"Bog Rat","subtypes":["Rat",null]},{"name":"Bog Rat","subtypes":["Rat"]},null]}',
    '{"cards":[]}',
    '{"error":"rate limited"}',
]

CURATED = [
    (1, 0, "Ash Drake", "Dragon, Spirit", "{T}: Put a +1/+1 counter on it.\nFlying", "Born of ember.", "R. Vale", "101",
     "http://img.example.com/101"),
    (1, 1, "Æther Well", "", "Draw a card.", "", "I. Drake", "", ""),
    (1, 2, "Plain Field", "", "", "", "R. Vale", "103", ""),
    (2, 0, "Bog Rat", "Rat", "", "", "", "", ""),
    (2, 1, "Bog Rat", "Rat", "", "", "", "", ""),
    (2, 2, "", "", "", "", "", "", ""),
]


def raw_lines(spark, feed_id=1, date=("2026", "11", "30"), bodies=PAGE_BODIES):
    from cardwright.spec import RAW_LINE_SCHEMA
    y, m, d = date
    return spark.createDataFrame([(feed_id, y, m, d, i + 1, b) for i, b in enumerate(bodies)], RAW_LINE_SCHEMA)


def curated_docs(spark):
    """The six curated rows as served documents, _id 'page.pos' so _id order is page order."""
    from cardwright.spec import DOCUMENT_SCHEMA
    return spark.createDataFrame([(f"{p}.{q}", *r) for (p, q, *r) in CURATED], DOCUMENT_SCHEMA)
