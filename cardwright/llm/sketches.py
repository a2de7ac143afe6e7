"""Document fingerprints that keep a fixed share of all shingle hashes.

Whether a hash is kept depends on its value alone. So sketches of any two texts can be compared or merged, and the
part of a short text that lies in a very long one can be estimated, which samples of a fixed size cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved

SHINGLE = 5
KEPT_SHARE = 1 / 8
#: Short texts keep their lowest hashes up to this number.
LEAST_KEPT = 16
#: Documents with ids in the same range of this many bits are put in order together.
RANGE_BITS = 8


def sketch(text: Column, shingle: int = SHINGLE, share: float = KEPT_SHARE) -> Column:
    """Sorted distinct hashes of the text's word shingles that lie in the lowest ``share`` of all hash values.

    A text with fewer than 16 such hashes keeps its 16 lowest ones instead. A text with fewer words is one shingle,
    and so is a text without words (null, empty). The union of two sketches, cut by the same rule, is the sketch of
    both texts.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    below = F.lit(-(1 << 63) + int(share * (1 << 64)))

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, shingle)))

    def kept(all_hashes: Column) -> Column:
        return _bound(F.array_distinct(F.filter(all_hashes, lambda h: h < below)), lambda low: F.when(
            F.size(low) >= LEAST_KEPT, F.array_sort(low)).otherwise(
            F.slice(F.array_sort(F.array_distinct(all_hashes)), 1, LEAST_KEPT)))

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), shingles), kept)


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, not once for each element that the body's lambdas visit."""
    return F.transform(F.array(value), body)[0]


def sketch_text(hashes: Column) -> Column:
    """A sketch as text: 16 hex digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too, from 0 to 1.

    Hashes count up to the smaller of the two sketches' largest ones: that far, both sketches are complete.
    """
    limit = F.least(F.element_at(a, -1), F.element_at(b, -1))
    complete = [F.size(F.filter(hashes, lambda h: h <= limit)) for hashes in (a, b)]
    return F.size(F.array_intersect(a, b)) / F.greatest(F.least(*complete), F.lit(1))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, hashes) with next_text and next_hashes, those of the next larger doc_id.

    The last document is followed by the first. Rows that share a doc_id follow each other in the order of their
    texts' hashes. A row without doc_id is followed by an empty text and follows none.

    Documents are ordered within short ranges of ids. Each range also gets the first document of the next range that
    holds any, so no task sees more than one range and texts are shuffled once.
    """
    ranged = docs.withColumn("range", F.shiftright("doc_id", RANGE_BITS))
    firsts = saved(ranged.where("doc_id is not null").groupBy("range").agg(F.min("doc_id").alias("first_id")),
                   new_folder(docs, "first-ids"))
    after = following(firsts.select(F.col("range").alias("value")))
    guests = saved(after.join(firsts.withColumnRenamed("range", "next"), "next")
                   .select(F.col("value").alias("guest_range"), F.col("first_id").alias("guest_id")),
                   new_folder(docs, "next-ids"))
    guests = docs.join(guests, F.col("doc_id") == F.col("guest_id")) \
        .select("doc_id", "text", "hashes", F.col("guest_range").alias("range"), F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    own = ranged.select("doc_id", "text", "hashes", F.coalesce("range", F.xxhash64("text")).alias("range"),
                        F.lit(False).alias("guest"))
    empty = F.col("doc_id").isNull()
    return own.union(guests) \
        .withColumn("next_text", F.when(~empty, F.lead("text").over(order))) \
        .withColumn("next_hashes", F.when(~empty, F.lead("hashes").over(order))) \
        .where("not guest").select("doc_id", "text", "hashes", "next_text", "next_hashes")


def following(values: DataFrame) -> DataFrame:
    """(value, next) from a table of distinct longs (value): the next larger one, and after the largest the smallest.

    Numbers are ordered within ranges, then the ranges themselves are, so no task orders more than 65,536 of them.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None or high - low < 1 << 16:
        every = Window.partitionBy(F.lit(0))
        return values.select("value", F.coalesce(F.lead("value").over(every.orderBy("value")), F.min("value").over(every))
                             .alias("next"))
    ranged = values.withColumn("range", F.shiftright("value", 16))
    firsts = ranged.groupBy("range").agg(F.min("value").alias("first"))
    after = following(firsts.select(F.col("range").alias("value"))) \
        .join(firsts.withColumnRenamed("range", "next"), "next").select(F.col("value").alias("range"), "first")
    within = F.lead("value").over(Window.partitionBy("range").orderBy("value"))
    return ranged.withColumn("within", within).join(after, "range").select("value", F.coalesce("within", "first").alias("next"))
