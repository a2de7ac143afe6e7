import datetime as dt
import json

import pytest

from cardwright.plans.common import Layout
from cardwright.plans.serving import RefreshInterrupted, run_refresh
from cardwright.sources import collection, zones
from cardwright.spec import CURATED_SCHEMA, DOCUMENT_SCHEMA, RAW_LINE_SCHEMA, RESPONSE_SCHEMA

DAY = dt.date(2026, 12, 10)
TS = dt.datetime(2026, 12, 10, 18, 56)


def _responses(spark):
    # Made-up recorded crawl: feed 1 complete in two pages, feed 2 fails for good on page 2.
    def body(names):
        return json.dumps({"cards": [{"name": n, "subtypes": ["Elf", None]} for n in names]})
    link = '<u?page=2>; rel="next"'
    rows = [
        (1, 1, DAY, 1, 1, TS, "u", 200, {"count": "2", "total-count": "3", "link": link}, body(["a", "b"])),
        (2, 1, DAY, 2, 1, TS, "u?page=2", 200, {"Count": "1", "Total-Count": "3"}, body(["c"])),
        (3, 2, DAY, 1, 1, TS, "v", 200, {"count": "1", "total-count": "2", "link": link}, body(["x"])),
        (4, 2, DAY, 2, 1, TS, "v?page=2", 429, {}, '{"error":"rate limited"}'),
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _seed(spark, layout):
    old = spark.createDataFrame([("old-1", "old", "", "", "", "", "", "")], DOCUMENT_SCHEMA)
    collection.publish(old, layout.served)


def _state(spark, layout):
    docs = sorted(map(tuple, collection.read_published(spark, layout.served).collect()))
    raw = sorted(map(tuple, zones.read_zone(spark, layout.raw, RAW_LINE_SCHEMA).collect()))
    cur = sorted(map(tuple, zones.read_zone(spark, layout.curated, CURATED_SCHEMA).collect()))
    return docs, raw, cur


def test_refresh_publishes_complete_crawls_only(spark, scratch):
    layout = Layout(f"{scratch}/clean")
    _seed(spark, layout)
    run_refresh(spark, _responses(spark), layout, DAY)
    docs, raw, _ = _state(spark, layout)
    assert [d[0] for d in docs] == ["1-2026-12-10-1-0", "1-2026-12-10-1-1", "1-2026-12-10-2-0"]
    assert docs[0][2] == "Elf" and {r[0] for r in raw} == {1}
    failed = spark.read.parquet(f"{layout.reports}/failed_crawls").collect()
    assert [(r["feed_id"], r["reason"]) for r in failed] == [(2, "missing_page")]


@pytest.mark.parametrize("stops", [("ingest",), ("curate",), ("ingest", "curate"), ("export",)])
def test_resumed_refresh_ends_as_a_clean_run(spark, scratch, stops):
    clean = Layout(f"{scratch}/clean")
    _seed(spark, clean)
    run_refresh(spark, _responses(spark), clean, DAY)
    resumed = Layout(f"{scratch}/resumed")
    _seed(spark, resumed)
    for stop in stops:
        with pytest.raises(RefreshInterrupted):
            run_refresh(spark, _responses(spark), resumed, DAY, stop_after=stop)
        if stop != "export":
            assert [d["_id"] for d in collection.read_published(spark, resumed.served).collect()] == ["old-1"]
    run_refresh(spark, _responses(spark), resumed, DAY)
    run_refresh(spark, _responses(spark), resumed, DAY)
    assert _state(spark, resumed) == _state(spark, clean)
