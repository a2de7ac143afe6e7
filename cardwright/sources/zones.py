"""Dated snapshot zones (raw and curated): Parquet partitioned ``year=/month=/day=/feed_id=``.

Each (day, feed) is a full copy of that feed's catalog for the day. Writes replace exactly the
partitions present in the written data (dynamic partition overwrite) and leave every other day alone;
:func:`write_day` replaces one given feed and day, even with no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.functions.dates import literal_parts
from cardwright.sources import storage
from cardwright.spec import ZONE_PARTITIONS


# Pages per output file: a (day, feed) of many pages is written by several tasks, never by one.
PAGES_PER_FILE = 256


def write_snapshot(df: DataFrame, zone: str, partitions: tuple[str, ...] = ZONE_PARTITIONS,
                   pages_per_file: int = PAGES_PER_FILE, made_from: DataFrame | None = None) -> None:
    """Write lines into the zone, replacing only the (day, feed) partitions they contain.

    ``made_from`` names the lines that ``df`` was derived from: a stored day and feed that they hold, but ``df`` has no
    row for, becomes empty instead of keeping its old rows.

    Spark stages the files and moves them into place at job commit, so a rerun of the same data gives the
    same zone and a failed job leaves the previous partitions readable. Rows are clustered by partition and
    page block, so files are few and a feed with a huge catalog is still split over many tasks.
    """
    emptied = []
    if made_from is not None and storage.exists(df.sparkSession, zone):
        stored = df.sparkSession.read.option("basePath", zone).schema(df.schema).parquet(zone)
        keys = [part.select(*partitions).distinct() for part in (stored, made_from, df)]
        emptied = keys[0].join(keys[1], list(partitions), "left_semi").join(keys[2], list(partitions), "left_anti").collect()
    for day in emptied:  # a few days of a few feeds
        write_day(df.limit(0), zone, day.feed_id, f"{day.year}-{day.month}-{day.day}")
    (df.repartition(*partitions, F.floor(F.col("page") / pages_per_file))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions)
       .parquet(zone))


def day_path(zone: str, date: str | dt.date, feed_id: int | None = None) -> str:
    y, m, d = literal_parts(date)
    path = f"{zone.rstrip('/')}/year={y}/month={m}/day={d}"
    return path if feed_id is None else f"{path}/feed_id={feed_id}"


def replace_day(df: DataFrame, zone: str, date: str | dt.date, pages_per_file: int = PAGES_PER_FILE) -> None:
    """Replace one day of all feeds with ``df``. Feeds without rows in ``df`` lose the day, and other days stay."""
    rows = df.drop(*[c for c in ZONE_PARTITIONS if c != "feed_id"])
    (rows.repartition("feed_id", F.floor(F.col("page") / pages_per_file))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feed_id")
         .parquet(day_path(zone, date)))


def write_day(df: DataFrame, zone: str, feed_id: int, date: str | dt.date) -> None:
    """Replace one feed and day with ``df`` (static overwrite of that one directory). An empty ``df``
    leaves the day present and empty."""
    df.drop(*[c for c in ZONE_PARTITIONS if c in df.columns]).write.mode("overwrite").parquet(
        day_path(zone, date, feed_id))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_zone(spark: SparkSession, zone: str, schema: T.StructType) -> DataFrame:
    """Every stored day of the zone; partition columns keep the declared (string) types."""
    if not storage.exists(spark, zone):
        return _empty(spark, schema)
    return spark.read.schema(schema).option("basePath", zone).parquet(zone).select(*schema.fieldNames())


def read_snapshot(spark: SparkSession, zone: str, date: str | dt.date, schema: T.StructType) -> DataFrame:
    """Exactly one stored day of every feed. Only that day's directory is listed and read."""
    path = day_path(zone, date)
    if not storage.exists(spark, path):
        return _empty(spark, schema)
    y, m, d = literal_parts(date)
    df = spark.read.schema(schema).option("basePath", zone).parquet(path)
    return df.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)).select(*schema.fieldNames())
