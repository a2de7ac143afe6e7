"""Jobs over the raw snapshot zone: parse reports, unnesting, curation, quality and change reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.functions.documents import document_id, to_document
from cardwright.functions.dates import snapshot_date
from cardwright.operators import cards as C
from cardwright.operators import reports as R
from cardwright.operators.changes import card_runs
from cardwright.operators.search import check_term, where_any
from cardwright.operators.union import concat_pages
from cardwright.plans.common import LAST_STORED_DAY, day_lines, new_layout, raw_lines
from cardwright.sources import json_days, zones
from cardwright.sources.tables import read_table
from cardwright.spec import CURATED_FIELDS, CURATED_SCHEMA, DEFAULT_SPEC, RAW_LINE_SCHEMA

UNNEST_COLUMNS = ("feed_id", "year", "month", "day", "page", "pos") + tuple(DEFAULT_SPEC.card_schema.fieldNames())


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored line holds a card array, and how many elements (null elements included)."""
    return C.page_report(raw_lines(spark, tables_dir))


def unnest_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per card element of every stored line, raw values and nulls kept."""
    return C.card_rows(raw_lines(spark, tables_dir)).select(*UNNEST_COLUMNS)


def fill_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnested cards with null top-level strings replaced by ''; numbers and arrays untouched."""
    return C.fill_strings(unnest_cards(spark, tables_dir))


def join_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's subtype list as one ', '-separated string."""
    schema = T.StructType([DEFAULT_SPEC.card_schema["subtypes"]])
    rows = C.expand(C.unnest(raw_lines(spark, tables_dir), schema), C.CARD, ("subtypes",))
    return C.join_arrays(rows, ("subtypes",), DEFAULT_SPEC.separator)


def infer_card_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field the upstream card objects carry, with the JSON types seen."""
    return R.field_census(raw_lines(spark, tables_dir))


def _inferred_cards(spark: SparkSession, bodies: DataFrame, folder: str, source: str) -> DataFrame:
    # Land the bodies as JSON Lines and let the JSON reader infer this batch's own schema. In JSON, line breaks
    # only stand between tokens, so a body that has some becomes one line without changing its content.
    bodies.select(F.regexp_replace("body", r"[\r\n]+", " ")).write.mode("overwrite").text(folder)
    pages = spark.read.option("mode", "PERMISSIVE").json(folder)
    if "cards" not in pages.columns or not isinstance(pages.schema["cards"].dataType, T.ArrayType):
        return spark.createDataFrame([], "source string")
    cards = pages.select(F.explode("cards").alias("card"))
    element = pages.schema["cards"].dataType.elementType
    if isinstance(element, T.StructType):
        cards = cards.select("card.*")
    return cards.withColumn("source", F.lit(source))


def concat_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the raw zone and of the recorded responses, each batch parsed with its own inferred
    schema, united by field name; conflicting field types are carried as text."""
    layout = new_layout(spark, "concat-pages")
    raw = _inferred_cards(spark, raw_lines(spark, tables_dir), f"{layout.root}/landed/raw", "raw_pages")
    responses = read_table(spark, tables_dir, "api_responses").where(F.col("status").between(200, 299))
    fetched = _inferred_cards(spark, responses.where(F.col("body").isNotNull()), f"{layout.root}/landed/responses",
                              "api_responses")
    return concat_pages(raw, fetched)


def raw_zone_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and stored day: parsed, bad, empty and repeated lines, cards and null cards."""
    return R.zone_quality(raw_lines(spark, tables_dir))


def curate_day_zone(spark: SparkSession, raw_zone: str, curated_zone: str, date: str | dt.date) -> DataFrame:
    """Curate one stored day: reads only that day's files, replaces only that day's curated partitions."""
    curated = C.curate(zones.read_snapshot(spark, raw_zone, date, RAW_LINE_SCHEMA))
    zones.replace_day(curated, curated_zone, date)
    return zones.read_snapshot(spark, curated_zone, date, CURATED_SCHEMA)


def curate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored raw line of every day flattened into curated cards, written as the curated zone."""
    layout = new_layout(spark, "curate-snapshot")
    zones.write_snapshot(C.curate(raw_lines(spark, tables_dir)), layout.curated)
    return zones.read_zone(spark, layout.curated, CURATED_SCHEMA)


def json_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored day's curated cards, read back from JSON Lines in plain YYYY/MM/DD folders."""
    layout = new_layout(spark, "json-zone")
    lines = raw_lines(spark, tables_dir)
    zones.write_snapshot(C.curate(lines), layout.curated)
    target = f"{layout.root}/json"
    for day in lines.select("year", "month", "day").distinct().collect():  # one row per stored day
        date = "-".join(day)
        json_days.write_json_day(zones.read_snapshot(spark, layout.curated, date, CURATED_SCHEMA), target, date)
    return json_days.read_json_days(spark, target)


def curate_day(spark: SparkSession, tables_dir: str, date: str | dt.date = LAST_STORED_DAY) -> DataFrame:
    """Curated cards of one stored day, as the daily job does; only that day's lines are read."""
    layout = new_layout(spark, "curate-day")
    zones.replace_day(C.curate(day_lines(spark, tables_dir, date)), layout.curated, date)
    return zones.read_snapshot(spark, layout.curated, date, CURATED_SCHEMA)


def read_snapshot(spark: SparkSession, tables_dir: str, date: str | dt.date = LAST_STORED_DAY) -> DataFrame:
    """Every stored line of one day, bodies untouched."""
    return day_lines(spark, tables_dir, date)


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored days of every feed as one history of cards, from which each day can be rebuilt."""
    lines = raw_lines(spark, tables_dir)
    return card_runs(lines, C.curate(lines))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a feed has no stored line, between the zone's first and last stored day."""
    return R.missing_days(raw_lines(spark, tables_dir), read_table(spark, tables_dir, "feeds"))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards each stored day added or removed against the feed's previous stored day."""
    lines = raw_lines(spark, tables_dir)
    return R.day_changes(lines, C.curate(lines))


def card_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each curated card as a JSON document with its deterministic id."""
    curated = C.curate(raw_lines(spark, tables_dir))
    date = snapshot_date(F.col("year"), F.col("month"), F.col("day"))
    return curated.select(document_id(F.col("feed_id"), date, F.col("page"), F.col("pos")).alias("_id"),
                          to_document().alias("document"))


def search_snapshot(spark: SparkSession, tables_dir: str, date: str | dt.date = LAST_STORED_DAY,
                    term: str = "drake") -> DataFrame:
    """The first 20 cards of one stored day matching ``term``, in page order, before publishing."""
    pattern = check_term(spark, term, "regex")
    cards = curate_day(spark, tables_dir, date)
    order = ("feed_id", "page", "pos") + CURATED_FIELDS
    top = where_any(cards, DEFAULT_SPEC.search_columns, pattern).orderBy(*order).limit(DEFAULT_SPEC.k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "feed_id", "page", "pos", *CURATED_FIELDS)
