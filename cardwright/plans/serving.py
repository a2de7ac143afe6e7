"""Export, publish and the daily refresh: curated days become the served collection.

The refresh runs ingest, curate and export in that order as plain calls in one Spark application. Each step
is idempotent and leaves a completion marker, so a refresh that stopped part way is resumed by running it
again with the same run date: finished steps are skipped, an unfinished one is redone from scratch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.dates import literal_parts
from cardwright.functions.documents import document_id
from cardwright.operators import reports as R
from cardwright.operators.cards import curate
from cardwright.operators.changes import collection_changes
from cardwright.plans.common import LAST_RUN_DATE, LAST_STORED_DAY, Layout, as_date, day_lines, new_layout
from cardwright.plans.ingest import Crawls, ingest_crawls, responses
from cardwright.plans.raw_zone import curate_day_zone
from cardwright.sources import collection, links, storage, zones
from cardwright.sources.tables import read_table
from cardwright.spec import CURATED_FIELDS, CURATED_SCHEMA, RAW_LINE_SCHEMA

STEPS = ("ingest", "curate", "export")
DAY_BEFORE = "2026-11-29"


class RefreshInterrupted(RuntimeError):
    """Raised when a refresh is asked to stop after a step (used to exercise resumption)."""


def documents(curated: DataFrame, date: str | dt.date) -> DataFrame:
    """Curated cards of one day as served documents with deterministic ids. Rows with the same id (a line
    stored twice) are kept once: the one whose fields sort lowest."""
    day = F.lit(as_date(date))
    keyed = curated.select(document_id(F.col("feed_id"), day, F.col("page"), F.col("pos")).alias("_id"),
                           F.struct(*CURATED_FIELDS).alias("doc"))
    return keyed.groupBy("_id").agg(F.min("doc").alias("doc")).select("_id", "doc.*")


def export_day(spark: SparkSession, curated_zone: str, target: str, date: str | dt.date) -> int | None:
    """Replace the served collection with the curated day. Returns the new version, or None when the day
    has no curated rows (the export is refused and the collection keeps its content)."""
    docs = documents(zones.read_snapshot(spark, curated_zone, date, CURATED_SCHEMA), date)
    try:
        return collection.publish(docs, target)
    except collection.EmptySnapshotError:
        return None


def seed_collection(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Start the served collection from the currently published documents."""
    collection.publish(read_table(spark, tables_dir, "published_cards"), target, allow_empty=True)


def export_snapshot(spark: SparkSession, tables_dir: str, date: str | dt.date = LAST_STORED_DAY) -> DataFrame:
    """The served collection after exporting one curated day."""
    layout = new_layout(spark, "export-snapshot")
    seed_collection(spark, tables_dir, layout.served)
    zones.replace_day(curate(day_lines(spark, tables_dir, date)), layout.curated, date)
    export_day(spark, layout.curated, layout.served, date)
    return collection.read_published(spark, layout.served)


def publish_replace(spark: SparkSession, tables_dir: str, first: str | dt.date = DAY_BEFORE,
                    second: str | dt.date = LAST_STORED_DAY) -> DataFrame:
    """Export one curated day and then another; the collection then holds exactly the second."""
    layout = new_layout(spark, "publish-replace")
    seed_collection(spark, tables_dir, layout.served)
    for day in (first, second):
        zones.replace_day(curate(day_lines(spark, tables_dir, day)), layout.curated, day)
        export_day(spark, layout.curated, layout.served, day)
    return collection.read_published(spark, layout.served)


def _run_folder(spark: SparkSession, layout: Layout, run_date: dt.date) -> str:
    """Where this run keeps its markers: the last run's folder if that run never finished, else a new one."""
    day = f"{layout.state}/refresh-{'-'.join(literal_parts(run_date))}"
    runs = len(storage.list_dirs(spark, day))
    unfinished = runs and not storage.exists(spark, f"{day}/{runs - 1:06d}/{STEPS[-1]}.done")
    return f"{day}/{runs - 1 if unfinished else runs:06d}"


def run_refresh(spark: SparkSession, all_responses: DataFrame, layout: Layout, run_date: str | dt.date,
                stop_after: str | None = None) -> int | None:
    """Refresh one run date: ingest its complete crawls into the raw zone (failed crawls are reported),
    curate the raw day, then replace the served collection, only after both days are written.

    A run that stopped is resumed: its finished steps are skipped. After a finished run, the same date is refreshed
    anew, and only feeds that are complete this time are published.
    ``stop_after`` names a step after which to stop with :class:`RefreshInterrupted`.
    Returns the published version, or None when nothing was published.
    """
    day = as_date(run_date)
    run = _run_folder(spark, layout, day)
    for step in STEPS:
        marker = f"{run}/{step}.done"
        if storage.exists(spark, marker):
            continue
        result = "none"
        if step == "ingest":
            ingest_crawls(Crawls(all_responses.where(F.col("run_date") == F.lit(day))), layout, day)
        elif step == "curate":
            curate_day_zone(spark, layout.raw, layout.curated, day)
        else:
            version = export_day(spark, layout.curated, layout.served, day)
            result = "none" if version is None else str(version)
        storage.write_text(spark, marker, result)
        if stop_after == step:
            raise RefreshInterrupted(f"stopped after {step} for {day}")
    outcome = storage.read_text(spark, f"{run}/export.done")
    return None if outcome in (None, "none") else int(outcome)


def daily_refresh(spark: SparkSession, tables_dir: str, run_date: str | dt.date = LAST_RUN_DATE) -> DataFrame:
    """The served collection after the daily refresh of one run date."""
    layout = new_layout(spark, "daily-refresh")
    seed_collection(spark, tables_dir, layout.served)
    run_refresh(spark, responses(spark, tables_dir), layout, run_date)
    return collection.read_published(spark, layout.served)


def refresh_restart(spark: SparkSession, tables_dir: str, run_date: str | dt.date = LAST_RUN_DATE) -> DataFrame:
    """A daily refresh stopped after ingest, started again and stopped after curate, then started again
    to completion; the collection ends as one uninterrupted run leaves it."""
    layout = new_layout(spark, "refresh-restart")
    recorded = responses(spark, tables_dir)
    seed_collection(spark, tables_dir, layout.served)
    for stop in ("ingest", "curate", None):
        try:
            run_refresh(spark, recorded, layout, run_date, stop_after=stop)
        except RefreshInterrupted:
            continue
    return collection.read_published(spark, layout.served)


def refresh_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up every recorded run date in ascending order and leave the latest collection.

    Ingest and curation of all dates run as one parallel pass (each complete crawl replaces only its own
    day); the collection is then replaced date by date, in order, for dates with curated cards.
    """
    layout = new_layout(spark, "refresh-backfill")
    recorded = responses(spark, tables_dir)
    seed_collection(spark, tables_dir, layout.served)
    crawls = Crawls(recorded)
    ingest_crawls(crawls, layout)
    lines = zones.read_zone(spark, layout.raw, RAW_LINE_SCHEMA)
    zones.write_snapshot(curate(lines), layout.curated, made_from=lines)
    dates = [r[0] for r in recorded.select("run_date").distinct().orderBy("run_date").collect()]
    for day in dates:
        export_day(spark, layout.curated, layout.served, day)
    return collection.read_published(spark, layout.served)


def refresh_from_urls(spark: SparkSession, urls: list[str], layout: Layout, run_date: str | dt.date,
                      transport: str = "http") -> tuple[int | None, list[tuple[int, str]]]:
    """Crawl the catalogs from their first-page URLs and refresh the collection from those that were read whole.

    Returns the published version (None if the collection stays as it was), and (number of the URL, reason) for each
    failed crawl."""
    day = as_date(run_date)
    pages = links.crawl_urls(spark, urls, day, storage.new_workspace(spark, "fetched"), transport)
    version = run_refresh(spark, pages, layout, day)
    failed = Crawls(pages).failed().select("feed_id", "reason").orderBy("feed_id").collect()  # a row per URL at most
    return version, [(row.feed_id, row.reason) for row in failed]


def refresh_from_url(spark: SparkSession, tables_dir: str, run_date: str | dt.date = LAST_RUN_DATE) -> DataFrame:
    """The served collection after a refresh that follows every feed's links from its base URL. The recorded responses of
    the run date answer the requests."""
    layout, day = new_layout(spark, "refresh-from-url"), as_date(run_date)
    seed_collection(spark, tables_dir, layout.served)
    starts = read_table(spark, tables_dir, "feeds").select("feed_id", F.col("base_url").alias("url"))
    pages = links.follow_recorded(responses(spark, tables_dir, day), starts, day, f"{layout.state}/links")
    run_refresh(spark, pages, layout, day)
    return collection.read_published(spark, layout.served)


def apply_changes(spark: SparkSession, docs: DataFrame, target: str, report: str) -> DataFrame:
    """Bring the served collection to the cards of ``docs`` and return what changed, which is also written to the new folder
    ``report``. Equal cards keep their ids. Without ``docs`` nothing changes. Readers see the old or the new collection."""
    old = collection.read_published(spark, target)
    changes = old.select("_id", F.lit("kept").alias("change"), *CURATED_FIELDS) if docs.isEmpty() else collection_changes(old, docs)
    changes.write.parquet(report)
    changes = spark.read.parquet(report)
    if not changes.where("change <> 'kept'").isEmpty():
        collection.publish(changes.where("change <> 'deleted'").drop("change"), target)
    return changes


def publish_changes(spark: SparkSession, tables_dir: str, date: str | dt.date = LAST_STORED_DAY) -> DataFrame:
    """What it takes to bring the served collection to one day's cards, after it has been done."""
    layout = new_layout(spark, "publish-changes")
    seed_collection(spark, tables_dir, layout.served)
    docs = documents(curate(day_lines(spark, tables_dir, date)), date)
    return apply_changes(spark, docs, layout.served, f"{layout.reports}/changes")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of served documents that are the same card under different ids."""
    return R.duplicate_documents(read_table(spark, tables_dir, "published_cards"))

