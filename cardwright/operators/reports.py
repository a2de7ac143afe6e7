"""Reports over the raw zone and the served collection: line quality, field census, day-to-day changes,
missing days and duplicate documents. All are aggregations with map-side partial aggregation, so a hot
feed, day or card does not gather its rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import snapshot_date
from cardwright.functions.json_pages import card_array
from cardwright.operators.cards import page_report
from cardwright.spec import CURATED_FIELDS, DEFAULT_SPEC, CatalogSpec

DAY = ("feed_id", "year", "month", "day")


def zone_quality(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per feed and stored day: lines, parsed and bad lines, empty pages, cards, null cards, repeated
    lines (lines minus distinct (page, body) pairs) and distinct pages."""
    cards = F.col("_cards")
    parsed = lines.select(*DAY, "page", F.sha2(F.col("body"), 256).alias("_body_hash"),
                          card_array(F.col("body"), spec.curate_schema, spec).alias("_cards"))
    per_line = parsed.select(
        *DAY, "page", "_body_hash",
        cards.isNotNull().alias("_parsed"),
        F.size(cards).alias("_n"),
        F.size(F.filter(cards, lambda c: c.isNull())).alias("_nulls"),
    )
    # First level: one row per distinct (day, page, body); the hash keeps whole bodies out of the shuffle.
    pairs = per_line.groupBy(*DAY, "page", "_body_hash").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_parsed").alias("parsed_lines"),
        F.count_if(F.col("_parsed") & (F.col("_n") == 0)).alias("empty_pages"),
        F.sum(F.when(F.col("_parsed"), F.col("_n"))).alias("cards"),
        F.sum(F.when(F.col("_parsed"), F.col("_nulls"))).alias("null_cards"),
    )
    out = pairs.groupBy(*DAY).agg(
        F.sum("lines").alias("lines"),
        F.sum("parsed_lines").alias("parsed_lines"),
        F.sum("empty_pages").alias("empty_pages"),
        F.coalesce(F.sum("cards"), F.lit(0)).alias("cards"),
        F.coalesce(F.sum("null_cards"), F.lit(0)).alias("null_cards"),
        F.count(F.lit(1)).alias("_distinct_pairs"),
        F.count_distinct("page").alias("pages"),
    )
    return out.select(
        *DAY,
        F.col("lines").cast("bigint").alias("lines"),
        F.col("parsed_lines").cast("bigint").alias("parsed_lines"),
        (F.col("lines") - F.col("parsed_lines")).cast("bigint").alias("bad_lines"),
        F.col("empty_pages").cast("bigint").alias("empty_pages"),
        F.col("cards").cast("bigint").alias("cards"),
        F.col("null_cards").cast("bigint").alias("null_cards"),
        (F.col("lines") - F.col("_distinct_pairs")).cast("bigint").alias("repeated_lines"),
        F.col("pages").cast("bigint").alias("pages"),
    )


_JSON_TYPE = r"^(ARRAY|OBJECT|BOOLEAN|STRING|VOID)"


def field_census(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Every top-level field carried by any card object, with the JSON types of its non-null values,
    the cards that carry it and how many of those hold null. Catches upstream schema drift."""
    parsed = page_report(lines, spec, keys=("body",)).where("parsed").select("body")
    variant_cards = F.from_json(F.col("body"), f"struct<{spec.array_field}: array<variant>>")[spec.array_field]
    objects = parsed.select(F.explode(variant_cards).alias("card")).where(
        F.schema_of_variant(F.col("card")).startswith("OBJECT"))
    members = objects.select(F.explode(F.try_variant_get(F.col("card"), "$", "map<string,variant>")))
    kind = F.regexp_extract(F.schema_of_variant(F.col("value")), _JSON_TYPE, 1)
    json_type = (F.when(kind == "VOID", F.lit(None))
                 .when(kind == "", F.lit("number"))
                 .otherwise(F.lower(kind)))
    typed = members.select(F.col("key").alias("field"), json_type.alias("json_type"))
    # Types first per (field, type), then per field: the second level sees a handful of rows per field.
    per_type = typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    return per_type.groupBy("field").agg(
        F.array_join(F.array_sort(F.collect_set("json_type")), ",").alias("json_types"),
        F.sum("n").cast("bigint").alias("cards_with_field"),
        F.coalesce(F.sum(F.when(F.col("json_type").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
    )


def stored_days(lines: DataFrame) -> DataFrame:
    """Distinct (feed_id, snapshot_date) with at least one line."""
    return lines.select("feed_id", snapshot_date(F.col("year"), F.col("month"), F.col("day")).alias("snapshot_date")).distinct()


def day_changes(lines: DataFrame, curated: DataFrame, fields: tuple[str, ...] = CURATED_FIELDS) -> DataFrame:
    """Cards each stored day added or removed against the feed's previous stored day, as multiset
    differences. Page and position are ignored, so a card that moved is unchanged."""
    days = stored_days(lines)
    prev = Window.partitionBy("feed_id").orderBy("snapshot_date")
    pairs = days.select("feed_id", "snapshot_date",
                        F.lag("snapshot_date").over(prev).alias("prev_date")).where(F.col("prev_date").isNotNull())
    counts = curated.select("feed_id", snapshot_date(F.col("year"), F.col("month"), F.col("day")).alias("d"),
                            *fields).groupBy("feed_id", "d", *fields).agg(F.count(F.lit(1)).alias("n"))
    # A day's own counts are +n for it; its counts are -n for the next stored day.
    current = counts.join(pairs.select("feed_id", F.col("snapshot_date").alias("d")), ["feed_id", "d"], "left_semi")
    previous = counts.join(pairs.select("feed_id", F.col("prev_date").alias("d"), "snapshot_date"), ["feed_id", "d"])
    signed = current.select("feed_id", F.col("d").alias("snapshot_date"), *fields, F.col("n").alias("delta")).unionByName(
        previous.select("feed_id", "snapshot_date", *fields, (-F.col("n")).alias("delta")))
    net = signed.groupBy("feed_id", "snapshot_date", *fields).agg(F.sum("delta").alias("delta")).where("delta != 0")
    return net.select(
        "feed_id", "snapshot_date",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("delta")).cast("bigint").alias("n"),
        *fields,
    )


def missing_days(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(feed_id, missing_date) for every feed and every date between the zone's first and last stored day
    on which the feed has no line at all."""
    days = stored_days(lines)
    bounds = days.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
    if bounds["lo"] is None:
        return feeds.select("feed_id", F.lit(None).cast("date").alias("missing_date")).where(F.lit(False))
    calendar = feeds.select("feed_id", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("missing_date"))
    return calendar.join(days.withColumnRenamed("snapshot_date", "missing_date"), ["feed_id", "missing_date"], "left_anti")


def duplicate_documents(docs: DataFrame, fields: tuple[str, ...] = CURATED_FIELDS) -> DataFrame:
    """Groups of at least two documents with the same fields (null equals null, not ''), with the number
    of copies and the smallest _id."""
    groups = docs.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"))
    return groups.where(F.col("copies") >= 2).select(*fields, F.col("copies").cast("bigint"), "first_id")
