"""Ingest recorded responses as they arrive, writing each crawl's raw snapshot once it is complete.

Each micro-batch lands its responses (partitioned by run date) and re-checks only the crawls the batch touched against
everything landed for them so far. A crawl is written when it becomes complete, and again only if a late response changes
which pages it accepts; a crawl that such a response shows to be incomplete is emptied. So the raw zone ends as one
batch job over all responses leaves it, in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwright.operators.crawl import snapshot_lines
from cardwright.plans.ingest import Crawls
from cardwright.sources import storage, zones
from cardwright.spec import RAW_LINE_SCHEMA, RESPONSE_SCHEMA

CRAWL = ["feed_id", "run_date"]


class IngestStreamFolders:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.written = f"{self.root}/written"
        self.raw = f"{self.root}/raw"
        self.failed = f"{self.root}/failed"
        self.checkpoint = f"{self.root}/checkpoint"


def _landed(spark: SparkSession, folders: IngestStreamFolders, touched: DataFrame) -> DataFrame:
    dates = [r[0] for r in touched.select("run_date").distinct().collect()]
    landed = spark.read.schema(RESPONSE_SCHEMA).option("basePath", folders.landing).parquet(folders.landing)
    return landed.where(F.col("run_date").isin(dates)).join(touched, CRAWL, "left_semi").select(
        *RESPONSE_SCHEMA.fieldNames())


def _written_before(spark: SparkSession, folders: IngestStreamFolders, batch_id: int) -> DataFrame:
    """The pages (as one hash) that earlier batches last wrote for each crawl; null if it was emptied."""
    if not storage.exists(spark, folders.written):
        return spark.createDataFrame([], "feed_id bigint, run_date date, written_pages bigint")
    written = spark.read.schema("feed_id bigint, run_date date, pages_hash bigint, batch int").parquet(folders.written)
    return written.where(F.col("batch") < batch_id).groupBy(*CRAWL).agg(F.max_by("pages_hash", "batch").alias("written_pages"))


def ingest_batch(batch: DataFrame, batch_id: int, folders: IngestStreamFolders) -> None:
    """Process one micro-batch (idempotent for a given batch id)."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{folders.landing}/batch={batch_id:010d}")
    crawls = Crawls(_landed(spark, folders, batch.select(*CRAWL).distinct()))
    complete = crawls.status.where(F.col("status") == "complete").select(*CRAWL, F.lit(True).alias("complete"))
    pages = crawls.accepted.groupBy(*CRAWL).agg(F.bit_xor(F.xxhash64("page", "response_id")).alias("accepted_pages"))
    now = crawls.status.select(*CRAWL).join(complete, CRAWL, "left").join(pages, CRAWL, "left").select(
        *CRAWL, F.when(F.col("complete"), F.col("accepted_pages")).alias("pages_hash"))
    changed = now.join(_written_before(spark, folders, batch_id), CRAWL, "left") \
        .where(~F.col("pages_hash").eqNullSafe(F.col("written_pages"))).select(*CRAWL, "pages_hash")
    # A batch that stops part way is done again as a whole: only the record of earlier batches counts.
    changed.write.mode("overwrite").parquet(f"{folders.written}/batch={batch_id}")
    changed = spark.read.schema(changed.schema).parquet(f"{folders.written}/batch={batch_id}")
    zones.write_snapshot(snapshot_lines(crawls.accepted, crawls.status.join(changed, CRAWL, "left_semi")), folders.raw)
    for gone in changed.where("pages_hash is null").collect():  # a few crawls that turned out to be incomplete
        zones.write_day(spark.createDataFrame([], RAW_LINE_SCHEMA), folders.raw, gone.feed_id, gone.run_date)
    crawls.failed().write.mode("overwrite").parquet(f"{folders.failed}/batch={batch_id}")


def start_ingest_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream response files under ``source``; snapshots go to ``root``/raw, progress to ``root``/checkpoint."""
    folders = IngestStreamFolders(root)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, folders))
              .option("checkpointLocation", folders.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot lines written by the ingest stream so far."""
    return zones.read_zone(spark, IngestStreamFolders(root).raw, RAW_LINE_SCHEMA)
