import datetime as dt
import json

from pyspark.sql import functions as F

from cardwright.operators import crawl as K
from cardwright.spec import RESPONSE_SCHEMA

DAY = dt.date(2026, 12, 1)
TS = dt.datetime(2026, 12, 1, 18, 56)


def _body(n):
    return json.dumps({"cards": [{"name": f"c{i}"} for i in range(n)]})


def _resp(rid, page, counts, total, status=200, attempt=1, nxt=True, body=None, headers=None):
    h = headers if headers is not None else {"count": str(counts), "total-count": str(total)}
    if nxt and headers is None:
        h["link"] = f'<u?page={page + 1}>; rel="next", <u?page=3>; rel="last"'
    return (rid, 1, DAY, page, attempt, TS, f"u?page={page}", status, h,
            body if body is not None else _body(counts))


def _crawls(spark, rows):
    facts = K.response_facts(spark.createDataFrame(rows, RESPONSE_SCHEMA))
    ranked = K.rank_responses(facts)
    accepted = K.accepted_responses(ranked)
    return facts, ranked, accepted, K.crawl_status(facts, accepted).first()


THREE_PAGES = [_resp(1, 1, 100, 250), _resp(2, 2, 100, 250), _resp(3, 3, 50, 250, nxt=False)]


def test_three_pages_complete_with_progress(spark):
    _, _, accepted, status = _crawls(spark, THREE_PAGES)
    assert (status["status"], status["reason"], status["pages"], status["cards"], status["total"]) == (
        "complete", None, 3, 250, 250)
    pct = [r["pct"] for r in K.ingest_progress(accepted).orderBy("page").collect()]
    assert pct == [40.0, 80.0, 100.0]


def test_one_page_without_next_is_complete(spark):
    assert _crawls(spark, [_resp(1, 1, 10, 10, nxt=False)])[3]["status"] == "complete"


def test_transient_failure_then_success(spark):
    rows = [THREE_PAGES[0], _resp(9, 2, 0, 0, status=503, body="", headers={}), _resp(2, 2, 100, 250, attempt=2),
            THREE_PAGES[2]]
    _, ranked, accepted, status = _crawls(spark, rows)
    assert status["status"] == "complete" and status["attempts"] == 4
    assert accepted.count() == 3
    quarantine = K.quarantined_responses(ranked).collect()
    assert [(r["response_id"], r["reason"]) for r in quarantine] == [(9, "http_status")]


def test_lasting_failure_is_missing_page(spark):
    err = '{"error":"rate limited","status":429}'
    rows = [THREE_PAGES[0]] + [_resp(10 + a, 2, 0, 0, status=429, attempt=a, body=err, headers={}) for a in (1, 2, 3)]
    status = _crawls(spark, rows)[3]
    assert (status["status"], status["reason"]) == ("failed", "missing_page")


def test_truncated_counts_fail_the_total(spark):
    rows = [_resp(1, 1, 100, 250), _resp(2, 2, 100, 250, nxt=False)]
    assert _crawls(spark, rows)[3]["reason"] == "total_mismatch"


def test_error_object_with_200_is_not_usable(spark):
    rows = [THREE_PAGES[0], _resp(2, 2, 100, 250, body='{"error":"oops"}'), THREE_PAGES[2]]
    _, ranked, _, status = _crawls(spark, rows)
    assert status["reason"] == "missing_page"
    assert {r["reason"] for r in K.quarantined_responses(ranked).collect()} == {"bad_body"}


def test_count_header_mismatch(spark):
    rows = [_resp(1, 1, 100, 250), _resp(2, 2, 100, 250, body=_body(99)), THREE_PAGES[2]]
    assert _crawls(spark, rows)[3]["reason"] == "count_mismatch"


def test_recorded_twice_keeps_one_and_quarantines_duplicate(spark):
    rows = THREE_PAGES + [_resp(7, 2, 100, 250, attempt=2)]
    facts, ranked, accepted, status = _crawls(spark, rows)
    assert status["status"] == "complete" and accepted.count() == 3
    q = K.quarantined_responses(ranked).collect()
    assert [(r["response_id"], r["reason"]) for r in q] == [(7, "duplicate")]
    assert accepted.count() + len(q) == facts.count()


def test_snapshot_lines_only_for_complete_crawls(spark):
    _, _, accepted, _ = _crawls(spark, THREE_PAGES)
    facts = K.response_facts(spark.createDataFrame(THREE_PAGES, RESPONSE_SCHEMA))
    lines = K.snapshot_lines(accepted, K.crawl_status(facts, accepted)).orderBy("page").collect()
    assert [(r["year"], r["month"], r["day"], r["page"]) for r in lines] == [("2026", "12", "01", p) for p in (1, 2, 3)]


def test_page_plan(spark):
    _, _, accepted, _ = _crawls(spark, THREE_PAGES)
    feeds = spark.createDataFrame([(1, "f", "u", "u?page={page}", 100, None, TS), (2, "g", "v", None, 100, None, TS)],
                                  "feed_id bigint, name string, base_url string, url_template string, page_size int, "
                                  "lang string, created_at timestamp")
    plan = K.page_plan(accepted, feeds).orderBy("page").collect()
    assert [(r["page"], r["url"]) for r in plan] == [(1, "u?page=1"), (2, "u?page=2"), (3, "u?page=3")]
    zero = K.page_plan(accepted.withColumn("total_count", F.lit(0).cast("bigint")), feeds)
    assert zero.count() == 0
