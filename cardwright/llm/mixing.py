"""Repeat or drop documents so that each source contributes its target share of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved

#: Documents are numbered within groups of similar length (about 9 % apart), each dealt into this many parts.
PARTS = 16


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) as they enter the mix: each row as often as ``plan_mix``
    says, which also takes the settings. Rows that repeat in full are taken equally often."""
    plan = plan_mix(docs, **settings).where("copies > 0") \
        .groupBy(F.col("doc_id").alias("mix_id"), F.col("tag").alias("mix_tag")).agg(F.max("copies").alias("mix_copies"))
    # The rows travel as one column, so no name of theirs can clash.
    return docs.select(F.struct("*").alias("row")) \
        .join(plan, F.col("row.doc_id").eqNullSafe(F.col("mix_id")) & (F.xxhash64("row.text") == F.col("mix_tag"))) \
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies"))).select("row.*")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, tag (hash of the text), size, source_size, target, copies.

    size is the text's number of words (null: 0). Sources in code point order, null last, take ``weights`` in turn and
    share ``share`` times all words; none gets more than ``most`` times its own words, and what it can't take goes to the
    others by weight. copies says how often the document enters the mix. Copies are drawn by systematic sampling: a
    source's documents stand in a row from short to long, each as wide as its expected copies, and one comes out for
    every whole number passed, counted from a random start. So a source's words come near its target, and the same
    input gives the same copies. An empty table gives an empty result.
    """
    sized = saved(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tag"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")),
        new_folder(docs, "sizes")) \
        .withColumn("length", F.floor(F.log2(F.col("size") + 1) * 8)) \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    blocks = sized.groupBy("source", "length", "part").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most) \
        .withColumnRenamed("source", "name")
    # However many documents a source has, it has at most PARTS blocks for each length.
    ahead = Window.partitionBy("source").orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.withColumn("ahead", F.coalesce(F.sum("rows").over(ahead), F.lit(0))) \
        .join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("source", "words", "rows") \
        .withColumnsRenamed({"length": "block_length", "part": "block_part"})
    number = F.row_number().over(Window.partitionBy("source", "length", "part").orderBy("size", "doc_id", "tag"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("ahead") + F.col("number")
    copies = F.floor(start + place * expected) - F.floor(start + (place - 1) * expected)
    return sized.withColumn("number", number) \
        .join(places, F.col("source").eqNullSafe(F.col("name")) & (F.col("length") == F.col("block_length"))
              & (F.col("part") == F.col("block_part"))) \
        .select("doc_id", "tag", "size", "source_size", "target", copies.alias("copies"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one row per source with its size in words.

    With sources in the order in which they reach their limit, the level that all others share by weight is the
    largest that any prefix of full sources leaves.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    return sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most))) \
        .withColumn("fills_at", F.col("limit") / F.col("weight")) \
        .withColumn("level", left / open_weight) \
        .withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
