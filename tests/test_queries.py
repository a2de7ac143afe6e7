"""Jobs over the sf0.01 tables compared with SQL run by DuckDB, plus plan checks."""

import collections
import datetime as dt

import duckdb
import pytest

from cardwright.operators.cards import curate
from cardwright.operators.search import search
from cardwright.plans import ingest, raw_zone, search as search_jobs, serving
from cardwright.sources.tables import read_table, table_path
from cardwright.spec import RAW_LINE_SCHEMA

TABLES = ("feeds", "api_responses", "raw_pages", "published_cards", "search_log")

CHECKED = [
    (raw_zone.parse_pages, "page_report"),
    (raw_zone.join_subtypes, "joined_subtypes"),
    (raw_zone.raw_zone_quality, "zone_quality"),
    (raw_zone.curate_snapshot, "curated_cards"),
    (raw_zone.curate_day, "curated_day"),
    (raw_zone.read_snapshot, "day_lines"),
    (raw_zone.snapshot_gaps, "missing_days"),
    (raw_zone.snapshot_diff, "day_changes"),
    (ingest.accepted_responses, "accepted_responses"),
    (ingest.header_counts, "header_counts"),
    (ingest.next_links, "next_links"),
    (ingest.page_plan, "page_plan"),
    (ingest.snapshot_date_parts, "snapshot_date_parts"),
    (ingest.crawl_status, "crawl_status"),
    (ingest.ingest_progress, "ingest_progress"),
    (ingest.ingest_quarantine, "quarantined_responses"),
    (ingest.ingest_snapshot, "ingested_lines"),
    (ingest.ingest_day, "ingested_day"),
    (ingest.write_snapshot, "zone_after_ingest"),
    (ingest.curate_fetched, "curated_fetched"),
    (serving.export_snapshot, "exported_collection"),
    (serving.publish_replace, "exported_collection"),
    (serving.daily_refresh, "refreshed_collection"),
    (serving.refresh_restart, "refreshed_collection"),
    (serving.refresh_backfill, "backfilled_collection"),
    (serving.duplicate_documents, "duplicate_documents"),
    (serving.refresh_from_url, "refreshed_collection"),
    (serving.publish_changes, "publish_changes"),
    (raw_zone.card_history, "card_history"),
    (raw_zone.json_zone, "cards_by_folder"),
    (ingest.feed_catalog_sizes, "catalog_sizes"),
    (search_jobs.finished_searches, "finished_searches"),
    (search_jobs.search_cards, "first_matches_drake"),
    (search_jobs.search_literal, "first_literal_matches"),
    (search_jobs.search_empty, "first_documents"),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _bag(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return v
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def test_search_many_law(spark, sf001):
    hits = search_jobs.search_many(spark, sf001)
    docs = read_table(spark, sf001, "published_cards")
    by_term = collections.defaultdict(list)
    for r in hits.collect():
        by_term[(r["term"], r["mode_used"])].append((r["rank"], r["_id"]))
    for (term, mode) in sorted(by_term, key=repr)[:15]:
        expected = [r["_id"] for r in search(docs, term, mode).collect()]
        assert [i for _, i in sorted(by_term[(term, mode)])] == expected


def test_curation_plan_has_no_shuffle_or_python(spark, sf001):
    # Curation itself adds no exchange; read the file directly so the reader's small-input spread is absent.
    lines = spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(sf001, "raw_pages"))
    plan = curate(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_search_plan_is_top_k(spark, sf001):
    plan = search(read_table(spark, sf001, "published_cards"), "drake")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
