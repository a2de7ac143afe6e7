"""Jobs over recorded API responses: the accepted response per page, crawl completeness, raw snapshots.

Recorded responses replace the live paged fetch; :mod:`cardwright.sources.paged_api` is the live form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.dates import date_parts
from cardwright.operators import crawl as K
from cardwright.operators.cards import curate
from cardwright.plans.common import LAST_RUN_DATE, Layout, as_date, land_raw_zone, new_layout
from cardwright.sources import zones
from cardwright.sources.tables import read_table
from cardwright.spec import CURATED_SCHEMA, RAW_LINE_SCHEMA

ACCEPTED_COLUMNS = ("feed_id", "run_date", "page", "response_id", "attempt", "url", "status", "body", "n_cards")


class Crawls:
    """The ranked responses of a set of crawls, their accepted pages and their status, built once."""

    def __init__(self, responses: DataFrame):
        self.facts = K.response_facts(responses)
        self.ranked = K.rank_responses(self.facts)
        self.accepted = K.accepted_responses(self.ranked)
        self.status = K.crawl_status(self.facts, self.accepted)

    def lines(self) -> DataFrame:
        return K.snapshot_lines(self.accepted, self.status)

    def failed(self) -> DataFrame:
        return self.status.where(F.col("status") == "failed")


def responses(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "api_responses")
    return df if run_date is None else df.where(F.col("run_date") == F.lit(as_date(run_date)))


def accepted_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one usable response per crawled page: smallest attempt, then smallest response_id."""
    return Crawls(responses(spark, tables_dir)).accepted.select(*ACCEPTED_COLUMNS)


def header_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-page card count and catalog total read from each response's headers."""
    return K.header_counts(responses(spark, tables_dir))


def next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-page and last-page URLs of each response's Link header."""
    return K.next_links(responses(spark, tables_dir))


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page URLs to fetch in parallel, from page one's total and the feed's URL template."""
    return K.page_plan(Crawls(responses(spark, tables_dir)).accepted, read_table(spark, tables_dir, "feeds"))


def snapshot_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded year, month and day strings of every run date."""
    dates = responses(spark, tables_dir).select("run_date").distinct()
    y, m, d = date_parts(F.col("run_date"))
    return dates.select("run_date", y.alias("year"), m.alias("month"), d.alias("day"))


def crawl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawl fetched the whole catalog, and why not."""
    return Crawls(responses(spark, tables_dir)).status


def feed_catalog_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog totals of complete crawls compared with the feed's previous one, to flag catalogs that shrink."""
    return K.catalog_sizes(Crawls(responses(spark, tables_dir)).status)


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards fetched so far against the reported total, for every accepted page."""
    return K.ingest_progress(Crawls(responses(spark, tables_dir)).accepted)


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response the ingest sets aside, with the reason; written as its own table."""
    layout = new_layout(spark, "quarantine")
    quarantined = K.quarantined_responses(Crawls(responses(spark, tables_dir)).ranked)
    path = f"{layout.reports}/quarantine"
    quarantined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_crawls(crawls: Crawls, layout: Layout, day: dt.date | None = None) -> None:
    """Write every complete crawl as its own day and feed of the raw zone (replacing only those) and
    report the failed crawls with their reasons. Failed crawls write nothing. When all crawls are of one ``day``,
    naming it replaces the day as a whole, so no feed keeps lines of an earlier run."""
    if day is None:
        zones.write_snapshot(crawls.lines(), layout.raw)
    else:
        zones.replace_day(crawls.lines(), layout.raw, day)
    (crawls.failed().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{layout.reports}/failed_crawls"))


def _written(spark: SparkSession, layout: Layout) -> DataFrame:
    return zones.read_zone(spark, layout.raw, RAW_LINE_SCHEMA)


def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot lines of every complete recorded crawl, one per page; failed crawls give none."""
    layout = new_layout(spark, "ingest-snapshot")
    ingest_crawls(Crawls(responses(spark, tables_dir)), layout)
    return _written(spark, layout)


def ingest_day(spark: SparkSession, tables_dir: str, run_date: str | dt.date = LAST_RUN_DATE) -> DataFrame:
    """Raw snapshot lines of the complete crawls of one run date; other dates are not read."""
    layout = new_layout(spark, "ingest-day")
    ingest_crawls(Crawls(responses(spark, tables_dir, run_date)), layout, as_date(run_date))
    return _written(spark, layout)


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone after writing every complete recorded crawl into it: those feeds and days are replaced,
    every other day keeps its lines."""
    layout = new_layout(spark, "write-snapshot")
    land_raw_zone(spark, tables_dir, layout)
    ingest_crawls(Crawls(responses(spark, tables_dir)), layout)
    return _written(spark, layout)


def curate_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and curate every complete recorded crawl in one job; writes the raw and curated days."""
    layout = new_layout(spark, "curate-fetched")
    ingest_crawls(Crawls(responses(spark, tables_dir)), layout)
    zones.write_snapshot(curate(_written(spark, layout)), layout.curated, made_from=_written(spark, layout))
    return zones.read_zone(spark, layout.curated, CURATED_SCHEMA)
