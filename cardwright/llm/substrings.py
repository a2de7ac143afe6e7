"""Remove passages that repeat across documents: every run of ``window`` words that an earlier document also has.

Windows are found level by level, each level twice as long as the one before. Only windows whose half-length seed
repeats in another document are examined at full length, and of those only the ones around a difference between
the copies are compared one by one.

- Level 1: of all half-length runs inside a window, the one with the smallest hash is its seed. Equal windows have
  equal seeds, and neighbouring windows mostly share theirs, so about one word in thirteen starts a seed.
- Level 2: the neighbouring windows of one seed form a block. When all occurrences of a repeated seed have the same
  block, its first document keeps the block and the others lose it.
- The rest: blocks that differ are split into their single windows, which are matched by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.words import CHECK_STEP, RunHashes, Words, text_slices

ANCHORS = "doc_id long, tag int, seed long, block long, start int, windows int"
WINDOWS = "doc_id long, tag int, hash long, check int, start int, windows int"
KEPT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_removed, kept_text and the SHA-256 of kept_text.

    Words are runs of non-space characters, unchanged. A word goes if a window of ``window`` words (an even number)
    covers it whose words also start in a document with a smaller doc_id. Windows are judged on the input. Kept words
    are joined by one space. A null text has no words. Rows without doc_id lose nothing and remove nothing; rows that
    share a doc_id do not count as earlier than each other. An empty table gives an empty result.
    """
    # The tag tells rows apart that share a doc_id. Both uses of `texts` below have one shuffle.
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("tag"), "text")
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, window), ANCHORS)
    seeds = anchors.groupBy("seed").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        (F.min("block") != F.max("block")).alias("mixed")).where("first_doc < last_doc")
    repeated = anchors.join(seeds.select("seed", "first_doc", "mixed"), "seed")
    whole = repeated.where("not mixed and doc_id > first_doc").select("doc_id", "tag", "start", "windows")

    windows = _with_spans(texts, repeated.where("mixed").select("doc_id", "tag", "start", "windows")) \
        .mapInArrow(lambda batches: _windows(batches, window), WINDOWS)
    firsts = windows.groupBy("hash", "check").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = windows.join(firsts.select("hash", "check", "first_doc"), ["hash", "check"]) \
        .where("doc_id > first_doc").select("doc_id", "tag", "start", "windows")
    return _with_spans(texts, whole.union(single)).mapInArrow(lambda batches: _kept(batches, window), KEPT)


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with the (start, windows) pairs that name its windows; a document has at most one pair per word."""
    lists = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return texts.join(lists, ["doc_id", "tag"], "left")


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    half = window // 2
    for batch in text_slices(batches, "text"):
        words = Words(batch.column("text"))
        n, rows = len(words.hashes), words.rows()
        if n < window:
            continue
        runs = RunHashes(words.hashes)
        at = np.arange(n - half + 1)
        seeds = runs(at, at + half)
        starts = np.arange(n - window + 1)
        chosen = starts + np.lib.stride_tricks.sliding_window_view(seeds, window - half + 1).argmin(axis=1)
        inside = rows[: n - window + 1] == rows[window - 1:]
        starts, chosen = starts[inside], chosen[inside]
        if not len(starts):
            continue
        new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(rows[starts], prepend=-1))
        count = np.diff(new, append=len(starts))
        first = starts[new]
        row = rows[first]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(row)), batch.column("tag").take(pa.array(row)),
            pa.array(seeds[chosen[new]].view(np.int64)), pa.array(runs(first, first + count + window - 1).view(np.int64)),
            pa.array((first - words.row_starts[row]).astype(np.int32)), pa.array(count.astype(np.int32))],
            ["doc_id", "tag", "seed", "block", "start", "windows"])


def _named_windows(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and start word of every window that the rows' spans name."""
    flat = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy())
    first, count = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(rows, count), np.repeat(first, count) + offset


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        batch = batch.filter(batch.column("spans").is_valid())
        if not batch.num_rows:
            continue
        words = Words(batch.column("text"))
        row, start = _named_windows(batch.column("spans"))
        at = start + words.row_starts[row]
        hashes = RunHashes(words.hashes)(at, at + window)
        check = RunHashes(words.hashes, CHECK_STEP)(at, at + window) >> np.uint64(33)
        # A text that repeats one word has many equal windows in a row: they are one line with a count.
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])
        new = np.flatnonzero(new)
        row = pa.array(row[new])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(row), batch.column("tag").take(row), pa.array(hashes[new].view(np.int64)),
            pa.array(check[new].astype(np.int32)), pa.array(start[new].astype(np.int32)),
            pa.array(np.diff(new, append=len(at)).astype(np.int32))],
            ["doc_id", "tag", "hash", "check", "start", "windows"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        spans = batch.column("spans")
        out = []
        for text, covered in zip(batch.column("text"), spans):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words), bool)
            for span in covered.as_py() or ():
                gone[span["start"]: span["start"] + span["windows"] + window - 1] = True
            kept = b" ".join(w for w, g in zip(words, gone) if not g) if gone.any() else b" ".join(words)
            out.append((len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(values, kind) for values, kind in
                   zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                         ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
