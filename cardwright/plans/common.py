"""Shared steps of the jobs: table loading, raw-zone landing and date defaults."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.dates import literal_parts
from cardwright.sources import storage, zones
from cardwright.sources.tables import read_table

# Days that the jobs take when no date is given: the zone's last stored day and the last recorded crawl.
LAST_STORED_DAY = "2026-11-30"
LAST_RUN_DATE = "2026-12-10"


class Layout:
    """Folders of one run: raw zone, curated zone, served collection and reports."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.curated = f"{self.root}/curated"
        self.served = f"{self.root}/served"
        self.reports = f"{self.root}/reports"
        self.state = f"{self.root}/state"


def new_layout(spark: SparkSession, name: str) -> Layout:
    return Layout(storage.new_workspace(spark, name))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_pages")


def land_raw_zone(spark: SparkSession, tables_dir: str, layout: Layout) -> None:
    """Store the recorded raw lines in the zone layout (one folder per day and feed)."""
    zones.write_snapshot(raw_lines(spark, tables_dir), layout.raw)


def day_lines(spark: SparkSession, tables_dir: str, *dates: str | dt.date) -> DataFrame:
    """The stored raw lines of the given days. The filter names the date columns, so it reaches the scan."""
    parts = [dict(zip(("year", "month", "day"), literal_parts(date))) for date in dates]
    wanted = [(F.col("year") == p["year"]) & (F.col("month") == p["month"]) & (F.col("day") == p["day"]) for p in parts]
    return raw_lines(spark, tables_dir).where(reduce(or_, wanted))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
