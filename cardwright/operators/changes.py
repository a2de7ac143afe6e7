"""Differences between card collections: what a publish changes, and the history behind daily full copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import snapshot_date
from cardwright.spec import CURATED_FIELDS


def card_key() -> Column:
    """Digest of all fields of a card; null and empty text differ."""
    return F.sha2(F.to_json(F.struct(*CURATED_FIELDS)), 256)


def collection_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How to bring the documents ``old`` to the cards of ``new`` (both: unique _id and card fields) with the fewest changes.

    One row per document with ``change``: 'kept' or 'updated' (new fields) where both have the _id; 'kept' with the old _id
    for the other cards that both hold, equal cards being paired in order of _id; else 'deleted' or 'inserted'. The rows that
    are not deleted are the new collection. Only digests and ids take part in the pairing.
    """
    old, new = (df.select("_id", F.struct(*CURATED_FIELDS).alias("card"), card_key().alias("key")) for df in (old, new))
    both = old.select("_id", F.col("key").alias("old_key"), F.col("card").alias("old_card")) \
        .join(new.select("_id", F.col("key").alias("new_key"), F.col("card").alias("new_card")), "_id", "full")
    same_id = both.where("old_key is not null and new_key is not null").select(
        "_id", F.when(F.col("old_key") == F.col("new_key"), "kept").otherwise("updated").alias("change"), "new_card")
    in_order = F.row_number().over(Window.partitionBy("key").orderBy("_id"))
    left = both.where("new_key is null").select("_id", F.col("old_key").alias("key"), F.col("old_card").alias("card")).withColumn("place", in_order)
    right = both.where("old_key is null").select(F.col("_id").alias("new_id"), F.col("new_key").alias("key"), F.col("new_card").alias("new_card")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("new_id")))
    paired = left.join(right, ["key", "place"], "full").select(
        F.coalesce("_id", "new_id").alias("_id"),
        F.when(F.col("new_id").isNull(), "deleted").when(F.col("_id").isNull(), "inserted").otherwise("kept").alias("change"),
        F.coalesce("card", "new_card").alias("card"))
    return same_id.union(paired).select("_id", "change", "new_card.*")


def card_runs(lines: DataFrame, curated: DataFrame) -> DataFrame:
    """Daily full copies folded into runs: one row per feed, card and longest run of successive stored days with equal ``copies``.

    ``lines`` (feed_id, year, month, day) says which days are stored, ``curated`` holds their cards. Days without a line don't
    break a run; a stored day without the card does. first_day and last_day bound the run, ``current`` says whether it reaches the
    feed's latest stored day. Any stored day is the rows whose run covers it, each taken ``copies`` times.
    """
    day = snapshot_date("year", "month", "day").alias("date")
    by_day = Window.partitionBy("feed_id").orderBy("date")
    days = lines.select("feed_id", day).distinct().withColumn("number", F.row_number().over(by_day)) \
        .withColumn("current", F.lead("date").over(by_day).isNull())  # a row per feed and day
    copies = curated.select("feed_id", day, card_key().alias("key"), F.struct(*CURATED_FIELDS).alias("card")) \
        .groupBy("feed_id", "date", "key").agg(F.count("*").alias("copies"), F.any_value("card").alias("card"))
    successive = Window.partitionBy("feed_id", "key", "copies").orderBy("number")
    runs = copies.join(days, ["feed_id", "date"]).withColumn("run", F.col("number") - F.row_number().over(successive))
    return runs.groupBy("feed_id", "key", "copies", "run") \
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.bool_or("current").alias("current"), F.any_value("card").alias("card")) \
        .select("feed_id", "first_day", "last_day", "copies", "current", "card.*")
