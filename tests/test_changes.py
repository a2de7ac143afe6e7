"""Crawls that follow links, and publishing only what changed."""

import collections
import datetime as dt
import json

from cardwright import refresh
from cardwright.operators.changes import card_runs
from cardwright.plans.common import Layout
from cardwright.plans.serving import apply_changes
from cardwright.sources import collection, links, zones
from cardwright.sources.paged_api import recorded_name
from cardwright.spec import CURATED_SCHEMA, DOCUMENT_SCHEMA, RAW_LINE_SCHEMA, RESPONSE_SCHEMA

DAY = dt.date(2026, 12, 10)


def _answer(url, names, total, following=None, status=200):
    # Made-up API responses for the tests.
    headers = {"count": str(len(names)), "total-count": str(total)} | ({"link": f'<{following}>; rel="next"'} if following else {})
    return url, {"status": status, "headers": headers, "body": json.dumps({"cards": [{"name": n} for n in names]})}


#: Catalog a is whole, b links back to its first page, c fails for good on its second page, d has no first page.
WEB = dict([_answer("a", "xy", 5, "a2"), _answer("a2", "z", 5, "a3"), _answer("a3", "vw", 5),
            _answer("b", "p", 2, "b2"), _answer("b2", "q", 2, "b"), _answer("c", "r", 2, "c2"), _answer("c2", "", 2, status=503),
            ("d", {"status": 404, "headers": {}, "body": "no such page"})])


def _record(folder):
    for url, response in WEB.items():
        with open(f"{folder}/{recorded_name(url)}", "w", encoding="utf-8") as file:
            json.dump(response, file)


def test_command_publishes_whole_catalogs_and_reports_the_others(spark, scratch, capsys):
    _record(scratch)
    target = f"{scratch}/target"
    arguments = ["--year", "2026", "--month", "12", "--day", "10", "--target", target, "--transport", f"files:{scratch}"]
    assert refresh.main([*arguments, "a", "b", "c", "d"]) == 1
    printed = capsys.readouterr().out
    assert "b: not used (link_mismatch)" in printed and "c: not used" in printed and "d: not used" in printed and "a: " not in printed
    served = {r._id: r.name for r in collection.read_published(spark, target + "/served").collect()}
    assert served == {f"1-2026-12-10-{page}-{pos}": name for page, pos, name in [(1, 0, "x"), (1, 1, "y"), (2, 0, "z"), (3, 0, "v"), (3, 1, "w")]}
    layout = Layout(target)
    assert zones.read_zone(spark, layout.raw, RAW_LINE_SCHEMA).count() == 3
    assert zones.read_zone(spark, layout.curated, CURATED_SCHEMA).count() == 5
    assert refresh.main([*arguments, "a"]) == 0
    assert refresh.main([*arguments, "b"]) == 1 and len(collection.read_published(spark, layout.served).collect()) == 5


def test_recorded_crawls_follow_links_like_live_ones(spark, scratch):
    _record(scratch)
    long = dict(_answer(f"e{n}", "k", 40, f"e{n + 1}" if n < 39 else None) for n in range(40))
    web = {**WEB, **long, "elsewhere": WEB["a"]}
    at = dt.datetime(2026, 12, 10)
    rows = [(number, 1 + "abcde".index(url[0]), DAY, 99, 1, at, url, r["status"], r["headers"], r["body"]) for number, (url, r) in enumerate(web.items())]
    starts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e0"), (6, "nowhere")], "feed_id long, url string")
    got = links.follow_recorded(spark.createDataFrame(rows, RESPONSE_SCHEMA), starts, DAY, f"{scratch}/steps")
    got = {(r.feed_id, r.page, r.url, r.status) for r in got.collect()}
    live = links.crawl_urls(spark, ["a", "b", "c", "d"], DAY, f"{scratch}/live", f"files:{scratch}")
    assert {row for row in got if row[0] < 5} == {(r.feed_id, r.page, r.url, r.status) for r in live.collect()}
    assert {row for row in got if row[0] >= 5} == {(5, n + 1, f"e{n}", 200) for n in range(40)} | {(6, 1, "nowhere", None)}


def _docs(spark, *rows):
    return spark.createDataFrame([(i, name, *[""] * 6) for i, name in rows], DOCUMENT_SCHEMA)


def test_only_differences_are_published(spark, scratch):
    target = f"{scratch}/served"
    collection.publish(_docs(spark, ("o1", "same"), ("o2", "same"), ("o3", None), ("o4", "gone"), ("n9", "before")), target)
    new = _docs(spark, ("n2", "same"), ("n1", "same"), ("n3", "same"), ("n4", ""), ("n9", "after"))
    changed = {(r._id, r.change, r.name) for r in apply_changes(spark, new, target, f"{scratch}/1").collect()}
    after = {("o1", "kept", "same"), ("o2", "kept", "same"), ("n3", "inserted", "same"), ("n4", "inserted", ""), ("n9", "updated", "after")}
    assert changed == after | {("o3", "deleted", None), ("o4", "deleted", "gone")}
    served = lambda: {(r._id, r.name) for r in collection.read_published(spark, target).collect()}
    assert served() == {(i, name) for i, _, name in after}
    version = collection.current_version(spark, target)
    for number, docs in enumerate((new, _docs(spark).limit(0)), 2):
        assert {r.change for r in apply_changes(spark, docs, target, f"{scratch}/{number}").collect()} == {"kept"}
    assert collection.current_version(spark, target) == version


def test_every_stored_day_can_be_rebuilt_from_the_history(spark):
    # Made-up days of one feed: a card pauses on a day with only an error, another one changes its copies.
    days = {"01": "aab", "02": "ab", "05": "", "06": "ab", "07": "abb"}
    lines = spark.createDataFrame([(1, "2026", "11", day, 1, "") for day in days], RAW_LINE_SCHEMA)
    cards = spark.createDataFrame([(1, "2026", "11", day, 1, pos, name, *[""] * 6) for day, names in days.items() for pos, name in enumerate(names)],
                                  CURATED_SCHEMA)
    runs = card_runs(lines, cards).collect()
    assert {(r.name, r.first_day.day, r.last_day.day, r.copies, r.current) for r in runs} == {
        ("a", 1, 1, 2, False), ("a", 2, 2, 1, False), ("a", 6, 7, 1, True), ("b", 1, 2, 1, False), ("b", 6, 6, 1, False), ("b", 7, 7, 2, True)}
    for day, names in days.items():
        held = collections.Counter({r.name: r.copies for r in runs if r.first_day.day <= int(day) <= r.last_day.day})
        assert held == collections.Counter(names)
