"""Nothing is lost silently: odd pages, feeds without totals, and days that are written again."""

import json

from pyspark.sql import functions as F

from cardwright.functions.json_pages import card_array
from cardwright.functions.patterns import search_pattern, term_problem
from cardwright.operators.cards import curate
from cardwright.sources import paged_api, zones
from cardwright.spec import CURATED_SCHEMA, RAW_LINE_SCHEMA


def test_patterns_anchor_and_escape(spark):
    cases = [("drake$", "drake\n", True), ("drake$", "drake\n\n", False), ("drake$", "a drake", True), (r"\$5", "$5", True), ("[$]", "$", True),
             (r"\\{T}", r"\{T}", True), (r"\Q{T}\E", "{T}", True), ("{T}", "{T}", True), ("a{2}$", "baa", True)]
    rows = spark.createDataFrame(cases, "term string, value string, expected boolean")
    mode = F.lit("regex")
    got = rows.select("term", "expected", term_problem(F.col("term"), mode).alias("problem"),
                      F.regexp_like("value", search_pattern(F.col("term"), mode)).alias("found")).collect()
    assert [(r.term, r.problem, r.found) for r in got] == [(term, None, expected) for term, _, expected in cases]


def test_one_odd_element_keeps_the_other_cards(spark):
    # Made-up page bodies, the last ones damaged on purpose.
    bodies = ['{"cards":[{"name":"A"}, 5, null, {"name":"B"}]}', '{"cards":[{"name":"A"}]} and more', "{'cards':[]}",
              '{"cards":[{"name":"A"}]} {"x":1}', '{"cards":[]}, {"x":1}', '{"cards":[{"name":"A"}],"n":NaN}', '[{"cards":[]}]',
              '{"cards":null}', "{}", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(card_array(F.col("body")).alias("cards")).collect()
    assert [c and c.name for c in rows[0].cards] == ["A", None, None, "B"]
    assert all(row.cards is None for row in rows[1:])


def test_feed_is_read_to_its_last_page(tmp_path):
    for headers in ({}, {"total-count": "2"}, {"total-count": "4", "count": "1"}):
        folder = tmp_path / str(len(list(tmp_path.iterdir())))
        folder.mkdir()
        for page in range(1, 5):
            link = {"link": f'<p{page + 1}>; rel="next"'} if page < 4 else {}
            (folder / paged_api.recorded_name(f"p{page}")).write_text(
                json.dumps({"status": 200, "headers": headers | link, "body": "x"}))
        reader = paged_api.PagedApiReader({"url": "p1", "url_template": "p{page}", "transport": f"files:{folder}"})
        assert [row[0] for part in reader.partitions() for row in reader.read(part)] == [1, 2, 3, 4]


def test_replaced_day_keeps_no_old_feed(spark, scratch):
    def day(feed, date):
        return spark.createDataFrame([(feed, *date.split("-"), 1, 0, *[""] * 7)], CURATED_SCHEMA)

    zone = f"{scratch}/zone"
    zones.replace_day(day(1, "2026-11-29"), zone, "2026-11-29")
    for feed in (1, 2):
        zones.replace_day(day(feed, "2026-11-30"), zone, "2026-11-30")
    left = zones.read_zone(spark, zone, CURATED_SCHEMA).collect()
    assert sorted((r.day, r.feed_id) for r in left) == [("29", 1), ("30", 2)]


def test_day_that_holds_only_errors_loses_its_old_cards(spark, scratch):
    # Made-up days: feed 1 is stored again with an error page only, feed 2 isn't stored again.
    def lines(rows):
        return spark.createDataFrame([(feed, "2026", "11", "30", 1, body) for feed, body in rows], RAW_LINE_SCHEMA)

    zone = f"{scratch}/zone"
    for stored in (lines([(1, '{"cards":[{"name":"A"}]}'), (2, '{"cards":[{"name":"B"}]}')]), lines([(1, '{"error":"x"}')])):
        zones.write_snapshot(curate(stored), zone, made_from=stored)
    assert [r.name for r in zones.read_zone(spark, zone, CURATED_SCHEMA).collect()] == ["B"]
