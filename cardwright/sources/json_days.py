"""Curated cards as JSON Lines in plain ``YYYY/MM/DD`` folders, for tools that know nothing of Spark's layouts.

Each line is one card: an object whose members are all strings. A day is written by one Spark job that replaces only that
day's folder, so a rerun never touches other days, and a day without cards leaves an empty folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.functions.dates import literal_parts
from cardwright.sources import storage
from cardwright.spec import CURATED_FIELDS

CARD_LINES = T.StructType([T.StructField(name, T.StringType()) for name in CURATED_FIELDS])
FOLDER_OF_FILE = r"(\d{4}/\d{2}/\d{2})/[^/]*$"


def write_json_day(cards: DataFrame, zone: str, date: str | dt.date) -> None:
    """Replace one day's folder with ``cards``, also when there are none."""
    folder = "/".join([zone.rstrip("/"), *literal_parts(date)])
    cards.select(*CURATED_FIELDS).write.mode("overwrite").json(folder)


def read_json_days(spark: SparkSession, zone: str) -> DataFrame:
    """All cards of all days: the day's folder below the zone, and the card's fields."""
    if not storage.exists(spark, zone):
        return spark.createDataFrame([], T.StructType([T.StructField("folder", T.StringType()), *CARD_LINES.fields]))
    lines = spark.read.schema(CARD_LINES).json(f"{zone.rstrip('/')}/*/*/*")
    return lines.select(F.regexp_extract("_metadata.file_path", FOLDER_OF_FILE, 1).alias("folder"), *CURATED_FIELDS)
