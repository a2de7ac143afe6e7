import random
import time

import pytest

from cardwright.llm import boilerplate, contamination, licences, mixing, personal_data, quality, sketches
from cardwright.llm.simhash import drop_near_duplicates
from cardwright.llm.webpages import extract_main_text, main_text
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string"


def test_site_lines_are_judged_by_site(spark, odd_docs):
    rows = [(i, f"Menu\nstory {i}\n\nsaid {i % 7}", "a") for i in range(20)] + [(50 + i, f"Menu\nitem {i}", "b") for i in range(3)]
    got = {r.doc_id: r.text for r in boilerplate.drop_site_lines(spark.createDataFrame(rows, DOCS), ratio=0.2).collect()}
    assert got[3] == "story 3\n\nsaid 3" and got[51] == "Menu\nitem 1"
    odd = boilerplate.drop_site_lines(odd_docs)
    assert odd.columns == [*odd_docs.columns, "line_count", "line_drops"]
    assert sorted(r.text or "" for r in odd.collect()) == sorted(r.text or "" for r in odd_docs.collect())


def test_copies_are_no_site_lines(spark):
    # Made-up pages of one source: a third are exact and near copies of one text, all others have a menu.
    pick = random.Random(1)
    line = lambda: " ".join(f"w{pick.randrange(5000)}" for _ in range(12))
    story = [line() for _ in range(20)]
    near = [[" ".join("edited" + str(i) if pick.random() < 0.02 else w for w in part.split()) for part in story] for i in range(100)]
    pages = [story] * 100 + near + [["Home News Contact", *(line() for _ in range(8))] for _ in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(page), "a") for i, page in enumerate(pages)], DOCS)
    got = boilerplate.drop_site_lines(docs)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert all(texts[i] == "\n".join(pages[i]) for i in range(200))
    assert all(texts[i] == "\n".join(pages[i][1:]) for i in range(200, 600))
    kept = {r.text for r in drop_near_duplicates(got).collect()}
    assert "\n".join(story) in kept and len(kept) >= 401


def test_sketches(spark, odd_docs):
    text = " ".join(f"w{i}" for i in range(4000))
    rows = spark.createDataFrame([(text, text + " and more", " ".join(f"w{i}" for i in range(1000)), "w1 w2 other")],
                                 "a string, b string, part string, other string")
    keep = {c: sketches.sketch(F.col(c)) for c in rows.columns}
    row = rows.select(*[sketches.containment(keep["a"], keep[c]).alias(c) for c in rows.columns]).first()
    assert row.a == 1 and row.b > 0.99 and row.part > 0.99 and row.other == 0
    docs = odd_docs.select("doc_id", "text", sketches.sketch(F.col("text")).alias("hashes"))
    after = {r.doc_id: r.next_text for r in sketches.with_next(docs).collect()}
    assert after[2] == "word" and after[7] is None and after[None] is None and len(after) == 9


def test_following_crosses_ranges(spark):
    values = [-(1 << 62), -5, 0, 1, 70_000, 70_001, 1 << 40, (1 << 62) + 3]
    got = sketches.following(spark.createDataFrame([(v,) for v in values], "value long")).collect()
    assert dict(map(tuple, got)) == dict(zip(values, values[1:] + values[:1]))


def test_quality_learns_and_scores_odd_rows(spark, odd_docs):
    good = [(i, f"A calm sentence about topic {i}, and then one more.") for i in range(300)]
    bad = [(1000 + i, f"BUY!! NOW!! number{i} !!! $$$ {i} !!!") for i in range(300)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    weights = quality.train(docs, labels)
    held_out = quality.score_quality(docs, weights).where(quality.is_held_out("doc_id")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id < 1000) for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, weights).collect())
    assert not quality.train(docs, labels.limit(0)).any()
    assert quality.keep_good(odd_docs, weights, 0.0).count() == odd_docs.count()


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><main><article><h1>A &amp; B</h1><p>First   <b>bold</b> text, long enough.
      <p>Second one.<br>Same block.</p><form>Mail: <input></form></article><div id="comments"><p>Nice post, thanks!</p></div></main>
      <script>var a = "</p><p>no</p>";</script><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst bold text, long enough.\n\nSecond one. Same block."
    story = "This is a sentence of the story, with a comma. " * 5
    assert main_text(f"<div><ul><li>One<li>Two</ul></div><div class=x><p>{story}</p><p>{story}</p></div>") == \
        f"{story.strip()}\n\n{story.strip()}"


STORY = "This is a sentence of the story, with a comma. " * 5


@pytest.mark.parametrize("name", ["elementor-widget elementor-widget-text-editor", "content-sidebar-wrap", "page-with-sidebar"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_like_menus_keep_their_text(name, tag):
    menu = '<div class="sidebar"><ul><li>Home</li><li>News</li></ul></div>'
    text = f"{STORY.strip()}\n\n{STORY.strip()}"
    assert main_text(f'<body><div class="{name}"><{tag}><p>{STORY}</p><p>{STORY}</p></{tag}>{menu}</div></body>') == text
    parts = f'<div class="{name}"><p>{STORY}</p></div>' * 2
    assert main_text(f"<body><{tag}>{parts}</{tag}></body>") == text


def test_long_comments_stay_out():
    comments = f'<div class="comments"><article class="comment">{STORY}</article>' + f"<p>{STORY}</p>" * 9 + "</div>"
    assert main_text(f"<body><div><p>{STORY}</p><p>{STORY}</p></div>{comments}</body>") == f"{STORY.strip()}\n\n{STORY.strip()}"


def test_text_around_the_largest_element_is_kept():
    page = f"<body><ul><li>Home</li><li>News</li></ul><div><h1>Title</h1><p>{STORY}</p><div>" + f"<p>{STORY}</p>" * 8 + "</div></div></body>"
    assert main_text(page) == "\n\n".join(["Title", *[STORY.strip()] * 9])


@pytest.mark.parametrize("page", ["", "   ", "<p>", "<", "<!-- ", "<script>x", "</div></p>", "<a b='", "<div>" * 3000])
def test_broken_pages_have_no_text(page):
    assert main_text(page).strip("<a b='") == ""


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>Hi</p>"), (2, "u", "<p>Hi</p>")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == ["", "Hi", "Hi"]


def test_contamination_finds_edited_items(spark, odd_docs):
    item = [f"q{i}" for i in range(40)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(item)]
    filler = " ".join(f"f{i}" for i in range(500))
    docs = spark.createDataFrame([(1, f"{filler} {' '.join(item).upper()}. {filler}"), (2, f"{filler} {' '.join(edited)}"),
                                  (3, filler), (4, " ".join(item[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contamination.find_contaminated(docs, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 1 and 0.6 < got[2, 7] < 1
    assert [r.doc_id for r in contamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4]
    assert contamination.drop_contaminated(odd_docs, items).count() == odd_docs.count()
    assert contamination.find_contaminated(docs, items.limit(0)).count() == 0


def test_every_copy_that_reaches_the_score_is_found(spark):
    # Made-up items of several lengths and edited copies of them.
    edits = {"fifth word changed": lambda i, w: ["changed"] if i % 5 == 2 else [w],
             "word after every fourth": lambda i, w: [w, "added"] if i % 4 == 3 else [w],
             "word after every third": lambda i, w: [w, "added"] if i % 3 == 2 else [w],
             "block in the middle": lambda i, w: ["more"] * 5 + [w] if i == 7 else [w]}
    items, docs = [], []
    for item_id, size in enumerate((5, 15, 40, 60)):
        item = [f"q{item_id}x{i}" for i in range(size)]
        items.append((item_id, " ".join(item)))
        docs += [(10 * item_id + k, " ".join(["before"] * 9 + [x for i, w in enumerate(item) for x in edit(i, w)] + ["after"] * 9))
                 for k, edit in enumerate(edits.values())]
    items = spark.createDataFrame(items, "item_id long, text string")
    alone = [docs, [*docs, *((100 + i.item_id, i.text) for i in items.collect())]]  # without and with whole copies
    for rows in alone:
        found = contamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
        assert {r.doc_id for r in found} == {r[0] for r in rows}


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, "word " * (1 + i % 50), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs).join(docs, "doc_id").groupBy("source") \
        .agg(F.first("target").alias("target"), F.first("source_size").alias("own"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    found = plan.collect()
    assert abs(sum(r.target for r in found) - 1.5 * sum(r.own for r in found)) < 1
    assert all(abs(r.taken - r.target) < 0.03 * r.target and r.target <= 2 * r.own for r in found)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == mixing.plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns and mixing.plan_mix(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_personal_data(spark, odd_docs):
    # Made-up personal data.
    text = "é mail a.b@c@mail.example.com, @x.y, ip 10.0.0.256 and 10.0.0.7, card 4111 1111-1111 1111, call +1 (017) 555-7713 now"
    spans = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.base_spans(text)]
    assert spans == [("email", "c@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (017) 555-7713")]
    got = personal_data.find_personal_data(odd_docs).collect()
    assert len(got) == odd_docs.count() and not any(r.spans for r in got)
    assert personal_data.thresholds([(0, 0.9, 1), (0, 0.8, 0), (1, 0.5, 1)]) == [0.9, 0.5, 2.0, 2.0]


def test_licences_are_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "x = 1"), ("a/b/d/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("a/b/d/y.py", None), ("a/b/d/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("top.py", ""), (None, "x")],
        "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licences.scan_licences(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "own"), "a/b/c/x.py": ("MIT", "inherited"), "a/b/d/LICENSE.txt": ("CC-BY-NC-4.0", "own"),
                   "a/b/d/y.py": ("CC-BY-NC-4.0", "inherited"), "a/b/d/z.py": ("Apache-2.0", "own"), "top.py": (None, None),
                   None: (None, None)}
    assert licences.scan_licences(files.limit(0)).count() == 0


def test_files_with_other_notices_inherit_nothing(spark):
    # Made-up files beside an MIT licence.
    files = spark.createDataFrame([
        ("p/LICENSE", "Released under the MIT License."), ("p/closed.py", "x = 1\n\nAll rights reserved.\n"), ("p/plain.py", "x = 1"),
        ("p/isc.c", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
        ("p/own.c", "Beerware: buy me a drink one day.")], "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licences.scan_licences(files).collect()}
    assert got["p/closed.py"] == ("proprietary", "own") and got["p/isc.c"] == ("ISC", "own") and got["p/plain.py"] == ("MIT", "inherited")
    own = spark.createDataFrame([("Beerware", "Beerware: buy me a drink one day.")], "licence string, notice string")
    assert {r.path: r.licence for r in licences.scan_licences(files, own).collect()}["p/own.c"] == "Beerware"


def test_long_names_and_many_spans_take_little_time():
    began = time.monotonic()
    page = f'<body><div class="{"part_" * 1000}x"><p>Text, with marks.</p></div><p class="{"part_" * 1000}sidebar">No.</p></body>'
    assert main_text(page) == "Text, with marks."
    log = "".join(f"10.0.{n // 250}.{n % 250} asked 300.1.2.{n} once\n" for n in range(20_000))  # a made-up log
    found = personal_data.candidates(log)
    assert sum(span["base"] for span in found) == 20_000 and len(found) > 30_000
    assert time.monotonic() - began < 60


def test_rewritten_personal_data_is_added(spark):
    # Made-up addresses, spelled out in every tenth text, and numbers that only look like addresses.
    pick = random.Random(5)
    name = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    rows, hidden = [], {}
    for i in range(600):
        address = f"{name()}@{name()}.com"
        if i % 10 == 0:
            address = address.replace("@", " (at) ").replace(".", " (dot) ")
            hidden[i] = address
        rows.append((i, f"{name()} {name()} write to {address} today, or see part {i}.{i % 7}.{pick.randrange(300, 999)}.4 of the list"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    found = {i: [rows[i][1][s.start:s.end] for s in got[i] if s.kind == 0] for i in got}
    right = sum(found[i] == [hidden[i]] for i in hidden)
    assert right >= 0.9 * len(hidden)
    assert sum(any(s.kind == 1 for s in spans) for spans in got.values()) < 30


def test_trees_learn_from_all_examples(spark, monkeypatch):
    # Made-up addresses: more examples than a table of 20,000 rows holds.
    line = " ".join(f"10.0.{i % 250}.{i % 199} or {i % 9}.{i % 7}.{300 + i % 600}.4" for i in range(150))
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit(line).alias("text"))
    fitted = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    assert all(len(r.base) == 150 for r in personal_data.find_personal_data(docs).collect())
    examples = sum(span["example"] is not None for span in personal_data.candidates(line))
    assert fitted[0] % examples == 0 and fitted[0] > 15_500
    assert personal_data.thresholds([(0, 0.9, 1), (0, 0.8, 0)], [99, 5]) == [0.8, 2.0, 2.0, 2.0]
