"""Which tokens of two tokenizers stand for the same text, and how usual each pairing is in the corpus.

Texts are encoded by a byte-level vocabulary (first) and a piece vocabulary (second). Per batch, tokens of both sides are
two tables of byte offsets keyed by document. An as-of merge finds the token of the other side that covers each token's
start; both directions together give all overlaps. Bytes at which tokens of both sides end cut a text into groups.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from cardwright.llm.byte_pairs import byte_characters
from cardwright.llm.saved import new_folder, saved
from cardwright.llm.words import joined, text_slices

#: How the byte-level vocabulary cuts a text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster encoder can't match the pattern on such a run of white space.
LONG_GAP = re.compile(r"\s{5000}")
#: Text of one batch in bytes.
BATCH_BYTES = 1 << 21
ALIGNED = ("doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, batch string, "
           "pairs array<int>, times array<int>, batch_pairs array<long>, batch_docs array<int>")
SEPARATORS = (",", "|", ";", "")
NO_TOKENS = np.zeros(0, np.int32)


class TokenPair:
    """Both tokenizers as their files' contents; each Python worker builds them once."""

    def __init__(self, first: str, second: bytes):
        self.first, self.second = first, second
        self._ready = False

    def __getstate__(self) -> dict:
        return {"first": self.first, "second": self.second, "_ready": False}

    def prepare(self) -> None:
        if self._ready:
            return
        self._slow = Tokenizer.from_str(self.first)
        self._slow.encode_special_tokens = True  # their strings in a text are ordinary text
        to_byte = {character: byte for byte, character in enumerate(byte_characters())}
        ids = json.loads(self.first)["model"]["vocab"]
        ranks = {bytes(to_byte[c] for c in token): number for token, number in ids.items()}  # ids stand in merge order
        self._fast = Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._pieces = model = SentencePieceProcessor(model_proto=self.second)
        first = {number: token for token, number in ranks.items()}
        self.bytes = [pa.array([first.get(n, b"") for n in range(max(first) + 1)], pa.large_binary()),
                      pa.array([bytes([int(model.id_to_piece(n)[3:5], 16)]) if model.is_byte(n)
                                else model.id_to_piece(n).replace("▁", " ").encode() for n in range(model.get_piece_size())], pa.large_binary())]
        self.lengths = [pc.binary_length(side).to_numpy() for side in self.bytes]
        self.names = [pa.array([f"{n}{end}" for end in SEPARATORS for n in range(len(side))]) for side in self.bytes]
        self._ready = True

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text on both sides; none if a side's tokens don't give back the text's bytes."""
        if text:
            spaced = " " + text
            first = self._slow.encode(spaced, add_special_tokens=False).ids if LONG_GAP.search(text) else self._fast.encode_ordinary(spaced)
            second = self._pieces.encode(text)  # it adds a space itself
            sides = np.array(first, np.int32), np.array(second, np.int32)
            if all(joined(side.take(pa.array(ids)), np.array([0, len(ids)]), pa.binary())[0].as_py() == spaced.encode()
                   for side, ids in zip(self.bytes, sides)):
                return sides
        return NO_TOKENS, NO_TOKENS


def read_tokenizers(byte_level_path: str, pieces_path: str) -> TokenPair:
    with open(byte_level_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
        return TokenPair(first.read(), second.read())


def align_tokens(docs: DataFrame, tokenizers: TokenPair) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the tokens of a space and the whole text by both tokenizers, put side by side.

    - n_first, n_second: tokens of each side. n_links: pairs of tokens (one of each side) that share a byte.
    - groups: the ids, such as ``5,7|9;3|4``: groups end where tokens of both sides do, the first side stands before ``|``.
    - batch, pairs, times, batch_pairs, batch_docs: links by pair of ids in the form that ``count_links`` reads.

    A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no tokens and empty groups. Other
    columns are not read. Memory grows with the longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared.value.prepare()
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "text", BATCH_BYTES)):
            yield _align(batch, shared.value, f"{task}-{number}")

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from ``align_tokens``, written to files before, with any other columns) with two sums over each text's links.

    A pair of ids counts the documents that hold it linked. n_best: links whose count is the highest of their first id, ties
    included. count_sum: the sum of the links' counts. The columns for links are dropped. A text without tokens has zeros.

    Pairs are counted per batch first, so a pair in every document is one row per batch; counts come back to the batches.
    """
    held = aligned.where("batch_pairs is not null") \
        .select("batch", F.posexplode(F.arrays_zip("batch_pairs", "batch_docs"))) \
        .select("batch", F.col("pos").alias("place"), "col.batch_pairs", "col.batch_docs")
    counts = held.groupBy("batch_pairs").agg(F.sum("batch_docs").alias("count")) \
        .withColumn("first_id", F.shiftright("batch_pairs", 32))
    highest = counts.groupBy("first_id").agg(F.max("count").alias("highest"))  # a row per id of the vocabulary
    known = counts.join(F.broadcast(highest), "first_id").select("batch_pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    by_batch = held.join(known, "batch_pairs").select(F.col("batch").alias("of"), "place", "count", "best")
    links = ("pairs", "times", "batch_pairs", "batch_docs", "batch")
    rest = aligned.drop("batch_pairs", "batch_docs")
    out = aligned.drop(*links).withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long")).schema
    return rest.groupBy("batch").cogroup(by_batch.groupBy("of")).applyInArrow(_sum_links, out)


def _align(batch: pa.RecordBatch, tokenizers: TokenPair, name: str) -> pa.RecordBatch:
    rows = [tokenizers.encode(text.as_py() or "") for text in batch.column("text")]
    frames = []
    for side in (0, 1):
        ids = [row[side] for row in rows]
        frame = pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": np.concatenate([NO_TOKENS, *ids]).astype(np.int64)})
        size = tokenizers.lengths[side][frame["id"].to_numpy()]
        frame["end"] = np.cumsum(size)
        frame["start"] = frame["end"] - size
        frame["place"] = np.arange(len(frame))
        frames.append(frame)
    first, second = frames
    a, b = _overlaps(first, second)
    n_docs = len(rows)
    doc = first["doc"].to_numpy()[a]
    pair = (first["id"].to_numpy()[a] << 32) | second["id"].to_numpy()[b]
    which, distinct = pd.factorize(pair)
    keys, times = np.unique(doc * max(1, len(distinct)) + which, return_counts=True)
    key_doc, key_pair = np.divmod(keys, max(1, len(distinct)))
    n_groups, groups = _groups(first, second, n_docs, tokenizers.names)

    def per_doc(values: np.ndarray, of: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n_docs + 1)), pa.int32()), pa.array(values.astype(np.int32)))

    def once(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        """The batch's own table stands in its first row."""
        return pa.array([values] + [None] * (n_docs - 1), pa.list_(kind))

    counts = [np.bincount(of, minlength=n_docs) for of in (first["doc"], second["doc"])]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), *map(pa.array, counts), pa.array(n_groups), pa.array(np.bincount(doc, minlength=n_docs)), groups,
         pa.array([name] * n_docs), per_doc(key_pair, key_doc), per_doc(times, key_doc),
         once(distinct, pa.int64()), once(np.bincount(key_pair, minlength=len(distinct)).astype(np.int32), pa.int32())],
        ["doc_id", "n_first", "n_second", "n_groups", "n_links", "groups", "batch", "pairs", "times", "batch_pairs", "batch_docs"])


def _overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places (first, second) of all tokens that share a byte: of two such tokens, the later one starts inside the other."""
    columns = ["doc", "start", "place"]
    of_first = pd.merge_asof(first[columns], second[columns], on="start", by="doc", suffixes=("", "_other"))["place_other"].to_numpy(np.int64)
    of_second = pd.merge_asof(second[columns], first[columns], on="start", by="doc", suffixes=("", "_other"))["place_other"].to_numpy(np.int64)
    later = first["start"].to_numpy()[of_second] != second["start"].to_numpy()  # equal starts were found above
    return np.concatenate([first["place"], of_second[later]]), np.concatenate([of_first, second["place"][later]])


def _groups(first: pd.DataFrame, second: pd.DataFrame, n_docs: int, names: list[pa.Array]) -> tuple[np.ndarray, pa.Array]:
    """How many groups each document has, and their ids as text."""
    ends = [frame["end"].to_numpy() for frame in (first, second)]
    at = np.zeros((2, (ends[0][-1] if len(ends[0]) else 0) + 1), bool)
    for side in (0, 1):
        at[side, ends[side]] = True
    both = at[0] & at[1]
    closes = [both[end] for end in ends]
    group = [np.cumsum(closing) - closing for closing in closes]
    docs = [frame["doc"].to_numpy() for frame in (first, second)]
    n_groups = np.bincount(docs[0][closes[0]], minlength=n_docs)
    # In the text a group's first side stands before its second side.
    size = [np.bincount(g, minlength=closes[0].sum()) for g in group]
    ahead = [np.cumsum(size[1]) - size[1], np.cumsum(size[0])]
    order = [np.arange(len(g)) + ahead[side][g] for side, g in enumerate(group)]
    last = [np.zeros(len(docs[0]), bool), np.append(docs[1][1:] != docs[1][:-1], True)[: len(docs[1])]]
    codes = np.empty(len(docs[0]) + len(docs[1]), np.int64)
    for side, frame in enumerate((first, second)):
        end = np.where(closes[side], side + 1, 0)
        end = np.where(last[side], 3, end)
        codes[order[side]] = frame["id"].to_numpy() + end * (len(names[side]) // len(SEPARATORS)) + side * len(names[0])
    strings = pa.concat_arrays(names).cast(pa.large_string()).take(pa.array(codes))
    tokens = sum(np.bincount(of, minlength=n_docs) for of in docs)
    return n_groups, joined(strings, np.concatenate([[0], np.cumsum(tokens)]))


def _sum_links(docs: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("place")
    count, best = known.column("count").to_numpy(), known.column("best").to_numpy().astype(np.int64)
    pairs, times = (docs.column(name).combine_chunks() for name in ("pairs", "times"))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy())])
    pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    for name, values in (("n_best", best), ("count_sum", count)):
        sums = np.concatenate([[0], np.cumsum(values[pairs] * times)])
        docs = docs.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    return docs.drop_columns(["pairs", "times", "batch"])
