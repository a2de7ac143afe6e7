import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwright.sources import collection, zones
from cardwright.spec import DOCUMENT_SCHEMA, RAW_LINE_SCHEMA
from fixtures import raw_lines


def _zone_rows(spark, zone):
    return sorted(map(tuple, zones.read_zone(spark, zone, RAW_LINE_SCHEMA).collect()))


def test_rewriting_a_day_leaves_other_days(spark, scratch):
    zone = f"{scratch}/raw"
    day1 = raw_lines(spark, date=("2026", "11", "29"))
    day2 = raw_lines(spark, date=("2026", "11", "30"))
    zones.write_snapshot(day1.unionByName(day2), zone)
    before = [r for r in _zone_rows(spark, zone) if r[3] == "29"]
    zones.write_snapshot(day2.where("page = 1"), zone)
    after = _zone_rows(spark, zone)
    assert [r for r in after if r[3] == "29"] == before
    assert [r[4] for r in after if r[3] == "30"] == [1]
    zones.write_snapshot(day2.where("page = 1"), zone)
    assert _zone_rows(spark, zone) == after


def test_empty_rewrite_empties_only_that_day(spark, scratch):
    zone = f"{scratch}/raw"
    zones.write_snapshot(raw_lines(spark, date=("2026", "11", "29")).unionByName(
        raw_lines(spark, date=("2026", "11", "30"))), zone)
    zones.write_day(spark.createDataFrame([], RAW_LINE_SCHEMA), zone, 1, "2026-11-30")
    assert zones.read_snapshot(spark, zone, "2026-11-30", RAW_LINE_SCHEMA).count() == 0
    assert zones.read_snapshot(spark, zone, "2026-11-29", RAW_LINE_SCHEMA).count() == 4


def test_read_snapshot_prunes_to_the_day(spark, scratch):
    zone = f"{scratch}/raw"
    zones.write_snapshot(raw_lines(spark, date=("2026", "11", "29")).unionByName(
        raw_lines(spark, date=("2026", "11", "30"))), zone)
    df = zones.read_snapshot(spark, zone, dt.date(2026, 11, 30), RAW_LINE_SCHEMA)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "day=30" in df.inputFiles()[0] and all("day=30" in f for f in df.inputFiles())
    assert "PartitionFilters" in plan or "partition" in plan.lower()
    assert {r["day"] for r in df.collect()} == {"30"} and dict(df.dtypes)["month"] == "string"
    assert zones.read_snapshot(spark, zone, "2026-10-01", RAW_LINE_SCHEMA).count() == 0


def _docs(spark, ids):
    return spark.createDataFrame([(i, f"n{i}", "", "", "", "", "", "") for i in ids], DOCUMENT_SCHEMA)


def test_publish_replaces_the_whole_collection(spark, scratch):
    target = f"{scratch}/served"
    collection.publish(_docs(spark, ["a", "b"]), target)
    collection.publish(_docs(spark, ["c"]), target)
    assert [r["_id"] for r in collection.read_published(spark, target).collect()] == ["c"]


def test_failed_publish_keeps_previous(spark, scratch):
    target = f"{scratch}/served"
    collection.publish(_docs(spark, ["a", "b"]), target)
    # A publish that dies before its job commits leaves a version folder without _SUCCESS.
    _docs(spark, ["x"]).write.parquet(f"{target}/version=0000000002/_temporary/0")
    assert sorted(r["_id"] for r in collection.read_published(spark, target).collect()) == ["a", "b"]
    collection.publish(_docs(spark, ["c"]), target)
    assert [r["_id"] for r in collection.read_published(spark, target).collect()] == ["c"]


def test_empty_publish_is_refused(spark, scratch):
    target = f"{scratch}/served"
    collection.publish(_docs(spark, ["a"]), target)
    with pytest.raises(collection.EmptySnapshotError):
        collection.publish(_docs(spark, []), target)
    assert [r["_id"] for r in collection.read_published(spark, target).collect()] == ["a"]
    assert collection.read_published(spark, f"{scratch}/never").count() == 0
