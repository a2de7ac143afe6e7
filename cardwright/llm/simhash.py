"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked where few bits differ.

The search is exact. Two fingerprints that differ in at most r bits agree on some k of k + r equal parts, so texts
are compared only within buckets of fingerprints that agree on k parts. Inside a bucket, fingerprints are stored as
bit planes: word i of a plane holds bit i of 64 fingerprints. One XOR per plane then updates 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.components import connected_components
from cardwright.llm.saved import new_folder, saved

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
#: Fingerprints of one bucket that are compared in one piece; larger buckets are cut into pairs of pieces.
PIECE = 2048


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): fingerprint (16 hex digits) and component_id.

    Texts are lower-cased (A-Z) and cut into words at white space; shingles of ``shingle`` words, repeats included,
    are hashed with XXH64, and a bit of the fingerprint is 1 if more than half of the hashes have it. Shorter texts
    are one shingle; texts without words (null, empty) have fingerprint zero. Documents are linked when at most
    ``max_bits`` bits differ, and component_id is the smallest doc_id that links lead to. Rows without doc_id get a
    component, but never name it, unless no row of the component has an id.
    """
    prints = saved(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, bits long"),
                   new_folder(docs, "fingerprints"))
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_pairs(groups.select("bits"), max_bits))
    rooted = groups.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "first_doc", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("bits", "component_id"), "bits") \
        .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one document of each group: the one with the smallest doc_id.

    Rows without doc_id always stay; rows that share a doc_id stay or go together."""
    gone = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id") \
        .select(F.col("doc_id").alias("repeated_id")).distinct()
    gone = saved(gone, new_folder(docs, "repeated"))  # Spark then knows its size and broadcasts it only if it is small
    # The rows travel as one column, so no name of theirs can clash.
    return docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("repeated_id"), "left_anti").select("row.*")


def near_pairs(prints: DataFrame, max_bits: int, agreeing: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (bits) with at most ``max_bits`` differing bits.

    Within a bucket each fingerprint is linked to the smallest one of its group rather than to every near one, so
    the number of links grows with the fingerprints, not with the square of a group's size.
    """
    edges = [round(64 * i / (agreeing + max_bits)) for i in range(agreeing + max_bits + 1)]
    parts = [((1 << last) - (1 << first)) for first, last in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agreeing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed]))
                         .alias("part", "key"))
    sizes = keys.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    pieces = keys.join(sizes, ["part", "key"]) \
        .withColumn("pieces", F.ceil(F.col("size") / PIECE)) \
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("pieces"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))) \
        .groupBy("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")) \
        .agg(F.collect_list("bits").alias("bucket"))
    return pieces.select("bucket").mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct()


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [_fingerprint(text.as_py() or "", shingle) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))],
                                         ["doc_id", "bits"])


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:]
    set_bits, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for first in range(0, len(starts), 1 << 16):  # long texts in pieces
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in
                           zip(starts[first: first + (1 << 16)].tolist(), ends[first: first + (1 << 16)].tolist())], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big")


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch.column("bucket")
        sizes = pc.list_value_length(buckets).to_numpy()
        values = buckets.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(sizes, dtype=np.int64)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1], 2 * PIECE), "right") if len(ends) else []
        for first, last in zip(cuts, [*cuts[1:], len(sizes)]):
            if first < last:
                own = values[ends[first] - sizes[first]: ends[last - 1]]
                a, b = near_in_buckets(own, sizes[first:last], max_bits)
                roots = _smallest(own, a, b)
                linked = roots != own
                yield pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)),
                                                  pa.array(roots[linked].view(np.int64))], ["a", "b"])


def near_in_buckets(values: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all values of the same bucket that differ in at most ``max_bits`` (under 8) bits.

    ``values`` holds one bucket of distinct 64-bit values after another. A block is one value against 64 values of
    its bucket. Three bit planes count the differing bits of the 64 pairs, a fourth marks pairs past the radius, and
    blocks whose pairs are all past it are abandoned.
    """
    blocks_of = -(-sizes // 64)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first_block = np.cumsum(blocks_of) - blocks_of
    cell = (first_block[bucket] + inside // 64) * 64 + inside % 64
    table = np.zeros(blocks_of.sum() * 64, np.uint64)
    table[cell] = values
    place = np.full(len(table), -1)
    place[cell] = np.arange(len(values))
    bits = np.unpackbits(table.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")  # block, value, bit
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    unused = np.packbits((place < 0).reshape(-1, 64), axis=1, bitorder="little").view(np.uint64)[:, 0]

    count = blocks_of[bucket]
    query = np.repeat(np.arange(len(values)), count)
    block = np.repeat(first_block[bucket], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    over = unused[block].copy()
    ones, twos, fours = (np.zeros(len(query), np.uint64) for _ in range(3))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for bit in range(64):
        differs = planes[bit][block] ^ (np.uint64(0) - ((values[query] >> np.uint64(bit)) & np.uint64(1)))
        carry, ones = ones & differs, ones ^ differs
        carry, twos = twos & carry, twos ^ carry
        carry, fours = fours & carry, fours ^ carry
        over |= carry | _above(ones, twos, fours, max_bits)
        if bit % 8 == 7:
            alive = over != full
            query, block, over, ones, twos, fours = (x[alive] for x in (query, block, over, ones, twos, fours))
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(near)
    a, b = query[row], place[block[row] * 64 + lane]
    return a[a != b], b[a != b]


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, limit: int) -> np.ndarray:
    """The lanes whose three-bit count is over ``limit``."""
    above, equal = np.zeros_like(ones), np.full_like(ones, 0xFFFFFFFFFFFFFFFF)
    for plane, digit in ((fours, 4), (twos, 2), (ones, 1)):
        if limit & digit:
            equal &= plane
        else:
            above |= equal & plane
            equal &= ~plane
    return above


def _smallest(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each value the smallest value (as a signed number) that links lead to."""
    roots = values.view(np.int64).copy()
    while len(a):
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        if np.array_equal(before, roots):
            break
    return roots.view(np.uint64)
