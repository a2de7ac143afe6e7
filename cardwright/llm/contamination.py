"""Find documents that hold test items, copied, edited or paraphrased in part.

Pairs of neighbouring words that are rare in the corpus seed the search: a document with some of an item's rarest pairs
is aligned with the item by the Smith-Waterman method, whose score tells how much of the item the document holds. Every
point that an edited copy loses in the score breaks one pair at most. So an item has more seeds than the least score lets
a copy lose points, and no copy that reaches the score goes unseen, whichever pairs it breaks.
Items are taken in blocks of bounded size. A block is sent to all executors, documents are read where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.words import RunHashes, Words, text_slices

#: Letters, digits and non-ASCII characters make words; case is ignored.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

SEED_WORDS = 2
#: How many of an item's seeds a passage must hold. More make more seeds, some of them common, but fewer alignments.
LEAST_SEEDS = 2
BLOCK_WORDS = 1 << 20
#: Cells of one batch of alignments.
CELLS = 1 << 20


@dataclass
class Items:
    """A block of test items: their words, the points that a copy may lose, and the seeds with the item and place of each."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    losses: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray


def find_contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score) for every document of ``docs`` (doc_id, text) that holds an item (item_id, text).

    The score is the best local alignment (match 1, change or gap -1) divided by the item's number of words: 1 for a
    whole copy, 0.6 for one with every fifth word changed. Items without words, or without item_id, match nothing;
    texts that are null or empty hold nothing. A copy shares a pair of neighbouring words with its item, or the item's only
    word.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [docs.mapInArrow(_matches(_shared(docs, block), least_score), "doc_id long, item_id long, score double")
             for block in item_blocks(docs, items, least_score)]
    out = found[0] if found else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.6) -> DataFrame:
    """The rows of ``docs`` (any columns, ``text`` among them) that hold no item."""
    for block in item_blocks(docs, items, least_score):
        docs = docs.mapInArrow(_clean(_shared(docs, block), least_score), docs.schema)
    return docs


def item_blocks(docs: DataFrame, items: DataFrame, least_score: float) -> Iterator[Items]:
    """Items with their seeds, at most about BLOCK_WORDS words at a time."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / (6 * BLOCK_WORDS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        words = Words(pa.array([row.text for row in rows], pa.string()), LETTERS, fold_case=True)
        length = np.diff(words.row_starts)
        losses = length - np.ceil(least_score * length - 1e-9).astype(np.int64)
        yield _with_rare_seeds(docs, Items(np.array([row.item_id for row in rows], np.int64), words.hashes, words.row_starts,
                                           losses, *_runs(words)))


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every run of SEED_WORDS words; a shorter row is one run."""
    row = words.rows()
    place = np.arange(len(row)) - words.row_starts[row]
    length = np.diff(words.row_starts)[row]
    starts = np.flatnonzero((place + SEED_WORDS <= length) | (place == 0))
    ends = np.minimum(starts + SEED_WORDS, words.row_starts[1:][row[starts]])
    return RunHashes(words.hashes)(starts, ends), row[starts], place[starts]


def _with_rare_seeds(docs: DataFrame, items: Items) -> Items:
    """Keep each item's rarest runs, by the number of documents that hold them; ties go by hash.

    An item keeps LEAST_SEEDS more than a copy can break, however often it was copied itself."""
    runs = np.unique(items.seeds)
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in text_slices(batches, "text"):
            hashes, row, _ = _runs(Words(batch.column("text"), LETTERS, fold_case=True))
            hit, run = _lookup(shared.value, hashes)
            pairs = np.unique(row[hit] * len(total) + run)
            total += np.bincount(pairs % len(total), minlength=len(total)) if len(pairs) else 0
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["run", "documents"])

    holders = np.zeros(len(runs), np.int64)
    if len(runs):
        for run, documents in docs.select("text").mapInArrow(counted, "run long, documents long").groupBy("run") \
                .agg(F.sum("documents")).collect():  # one row per run of the block
            holders[run] = documents
    order = np.lexsort((items.seeds, holders[np.searchsorted(runs, items.seeds)], items.seed_items))
    owner = items.seed_items[order]
    per_item = np.bincount(owner, minlength=len(items.ids))
    rank = np.arange(len(owner)) - (np.cumsum(per_item) - per_item)[owner]
    kept = order[rank < (items.losses + LEAST_SEEDS)[owner]]
    kept = kept[np.argsort(items.seeds[kept], kind="stable")]
    return Items(items.ids, items.words, items.starts, items.losses, items.seeds[kept], items.seed_items[kept],
                 items.seed_places[kept])


def _lookup(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``hashes`` that are among the sorted ``known`` values, and where they are there."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[at] == hashes)
    return hit, at[hit]


def _shared(docs: DataFrame, items: Items):
    return docs.sparkSession.sparkContext.broadcast(items)


def _matches(shared, least_score: float):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, item, score = aligned(batch.column("text"), shared.value)
            good = score >= least_score
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[good])), pa.array(shared.value.ids[item[good]]),
                 pa.array(score[good])], ["doc_id", "item_id", "score"])
    return matches


def _clean(shared, least_score: float):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, _, score = aligned(batch.column("text"), shared.value)
            keep = np.ones(batch.num_rows, bool)
            keep[row[score >= least_score]] = False
            yield batch.filter(pa.array(keep))
    return clean


def aligned(texts: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and best score of every text and item that share seeds close to each other."""
    words = Words(texts, LETTERS, fold_case=True)
    hashes, row, place = _runs(words)
    first, last = np.searchsorted(items.seeds, hashes, "left"), np.searchsorted(items.seeds, hashes, "right")
    count = last - first
    hit = np.repeat(np.arange(len(hashes)), count)
    seed = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    row, item, begin = row[hit], items.seed_items[seed], place[hit] - items.seed_places[seed]
    length = np.diff(items.starts)
    if not len(row):
        return row, item, np.zeros(0)

    # Hits that would start the item at about the same word belong to one passage.
    order = np.lexsort((begin, item, row))
    row, item, begin, seed = row[order], item[order], begin[order], seed[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(begin) > items.losses[item[1:]])
    passage = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    different = np.bincount(np.unique(passage * len(items.seeds) + seed) // len(items.seeds), minlength=len(starts))
    unbroken = np.bincount(items.seed_items, minlength=len(length)) - items.losses
    enough = different >= unbroken[item[starts]]
    ends = np.append(starts[1:], len(row)) - 1
    row, item, low, high = (x[enough] for x in (row[starts], item[starts], begin[starts], begin[ends]))

    slack = items.losses[item]
    size = np.diff(words.row_starts)[row]
    left = np.clip(low - slack, 0, size) + words.row_starts[row]
    right = np.clip(high + length[item] + slack, 0, size) + words.row_starts[row]
    score = np.zeros(len(row))
    order = np.lexsort((right - left, length[item]))
    while len(order):
        most = max(1, CELLS // int(max((right - left)[order[:64]].max(), 1)))
        part, order = order[:most], order[most:]
        score[part] = _smith_waterman(items.words, items.starts[item[part]], length[item[part]],
                                      words.hashes, left[part], (right - left)[part]) / length[item[part]]
    best = np.lexsort((-score, item, row))
    once = np.ones(len(best), bool)
    once[1:] = (np.diff(row[best]) != 0) | (np.diff(item[best]) != 0)
    best = best[once]
    return row[best], item[best], score[best]


def _smith_waterman(a: np.ndarray, a_start, a_size, b: np.ndarray, b_start, b_size) -> np.ndarray:
    """Best local alignment score of each pair of word runs; all pairs advance together, one word of ``a`` at a time."""
    columns = np.arange(b_size.max())
    inside = columns < b_size[:, None]
    right = b[np.minimum(b_start[:, None] + columns, len(b) - 1)]
    scores, best = np.zeros((len(b_size), len(columns) + 1), np.int32), np.zeros(len(b_size), np.int32)
    for step in range(a_size.max()):
        going = step < a_size
        word = a[np.minimum(a_start + step, len(a) - 1)]
        same = (right == word[:, None]) & inside & going[:, None]
        reached = np.maximum(np.maximum(scores[:, :-1] + np.where(same, 1, -1), scores[:, 1:] - 1), 0)
        scores[:, 1:] = np.maximum.accumulate(reached + columns, axis=1) - columns  # gaps in a cost 1 a word
        best = np.maximum(best, np.where(going, scores.max(axis=1), 0))
    return best
