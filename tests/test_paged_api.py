import json
import os

import pytest
from pyspark.sql import functions as F

from cardwright.operators.cards import page_report
from cardwright.sources.paged_api import recorded_name, register

BASE = "https://api.example.test/v1/cards"


def _page(n, total, nxt):
    # Made-up API responses for the test.
    headers = {"Count": str(n), "Total-Count": str(total)}
    if nxt:
        headers["Link"] = f'<{BASE}?page=9>; rel="last", <{nxt}>; rel="next"'
    return {"status": 200, "headers": headers, "body": json.dumps({"cards": [{"name": f"c{i}"} for i in range(n)]})}


def _record(folder, url, rec):
    with open(os.path.join(folder, recorded_name(url)), "w", encoding="utf-8") as f:
        json.dump(rec, f)


@pytest.fixture()
def recorded(scratch):
    _record(scratch, BASE, _page(100, 250, f"{BASE}?page=2"))
    _record(scratch, f"{BASE}?page=2", [{"status": 503, "headers": {}, "body": ""}, _page(100, 250, f"{BASE}?page=3")])
    _record(scratch, f"{BASE}?page=3", _page(50, 250, None))
    return scratch


def _read(spark, folder, **opts):
    register(spark)
    reader = spark.read.format("paged_api").option("url", BASE).option("transport", f"files:{folder}")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def test_template_pages_fetched_in_ranges(spark, recorded):
    df = _read(spark, recorded, url_template=f"{BASE}?page={{page}}", pages_per_partition="1")
    assert df.rdd.getNumPartitions() == 3
    pages = df.select("page", F.col("body")).withColumnRenamed("body", "body")
    cards = page_report(pages.withColumn("feed_id", F.lit(1)), keys=("page",)).agg(F.sum("n_cards")).first()[0]
    assert cards == 250 and sorted(r["page"] for r in df.collect()) == [1, 2, 3]


def test_link_following_without_template(spark, recorded):
    rows = _read(spark, recorded).orderBy("page").collect()
    assert [r["page"] for r in rows] == [1, 2, 3] and all(r["status"] == 200 for r in rows)


def test_lasting_failure_fails_the_read(spark, recorded):
    _record(recorded, f"{BASE}?page=2", {"status": 429, "headers": {}, "body": '{"error":"rate limited"}'})
    with pytest.raises(Exception, match="429"):
        _read(spark, recorded, url_template=f"{BASE}?page={{page}}").collect()
