import datetime as dt
import glob

from cardwright.operators.cards import curate
from cardwright.plans.ingest import Crawls
from cardwright.spec import RESPONSE_SCHEMA
from cardwright.streaming.curate import read_curated_sink, start_curate_stream
from cardwright.streaming.ingest import IngestStreamFolders, ingest_batch, read_ingested, start_ingest_stream
from fixtures import raw_lines


def test_curate_stream_resumes_without_loss_or_repeat(spark, scratch):
    source, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    days = [raw_lines(spark, date=("2026", "11", d)) for d in ("28", "29", "30")]
    days[0].coalesce(1).write.parquet(f"{source}/a")
    start_curate_stream(spark, f"{source}/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    days[1].coalesce(1).write.parquet(f"{source}/b")
    days[2].unionByName(days[2].where("page = 1")).coalesce(1).write.parquet(f"{source}/c")
    start_curate_stream(spark, f"{source}/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    start_curate_stream(spark, f"{source}/*", sink, ckpt).awaitTermination()
    got = sorted(map(tuple, read_curated_sink(spark, sink).collect()))
    expected = sorted(map(tuple, curate(days[0].unionByName(days[1]).unionByName(days[2]).unionByName(
        days[2].where("page = 1"))).collect()))
    assert got == expected


def _response(response_id, page, attempt, last=False):
    """A made-up page of two cards; the catalog has four."""
    headers = {"count": "2", "total-count": "4"} | ({} if last else {"link": '<p?page=2>; rel="next"'})
    body = '{"cards":[{"name":"a%d"},{"name":"b"}]}' % response_id
    return (response_id, 1, dt.date(2026, 12, 1), page, attempt, dt.datetime(2026, 12, 1, 18, 56), "p", 200, headers, body)


def test_ingest_stream_follows_late_responses(spark, scratch):
    arrivals = [
        [_response(1, 1, 2)],
        [_response(2, 2, 1, last=True)],  # complete
        [_response(3, 1, 1)],  # a smaller attempt arrives late and is the one to take
        [_response(4, 3, 1)],  # a third page shows that the crawl is not complete
        [_response(5, 3, 0, last=True)],
    ]
    seen, found = [], []
    for number, rows in enumerate(arrivals):
        seen += rows
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        start_ingest_stream(spark, f"{scratch}/in/*", f"{scratch}/out").awaitTermination()
        stored = sorted(map(tuple, read_ingested(spark, f"{scratch}/out").collect()))
        assert stored == sorted(map(tuple, Crawls(spark.createDataFrame(seen, RESPONSE_SCHEMA)).lines().collect()))
        found.append(len(stored))
    assert found == [0, 2, 2, 0, 0]


def test_changed_crawls_are_found_by_several_tasks(spark, scratch):
    # Made-up responses: twenty crawls of one page.
    at = dt.datetime(2026, 12, 1, 19)
    responses = spark.createDataFrame(
        [(i, i, at.date(), 1, 1, at, "u", 200, {"count": "1", "total-count": "1"}, '{"cards":[{"name":"Bog Rat"}]}') for i in range(20)],
        RESPONSE_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ingest_batch(responses, 0, IngestStreamFolders(scratch))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert read_ingested(spark, scratch).count() == 20
    assert len(glob.glob(f"{scratch}/written/batch=0/part-*")) > 1
