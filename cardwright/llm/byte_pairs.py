"""Byte-pair encoding of texts with a public vocabulary, and decoding back to the vocabulary's strings.

The vocabulary comes from a tokenizer file (JSON) whose words end in a marker such as ``</w>``. A word's symbols form a
doubly linked list, and a priority queue holds the rank of every pair of neighbours. The lowest rank merges first, the
leftmost one among equals; entries whose symbols have changed since are skipped.

The file is read once and sent to the executors: its size is that of a vocabulary, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardwright.llm.words import joined, text_slices

#: Separators that Python's ``str.split`` knows, but the vocabulary's rules count as characters.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words without white space that one Python worker remembers the ids of.
REMEMBERED = 1 << 17


class BytePairs:
    """Ids of lower-cased texts under the merges of one tokenizer file, which must state these rules:
    NFC, lower case, words cut by one pattern, bytes as characters, an end-of-word marker."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or not split["invert"]:
            raise ValueError("the file must hold byte pairs with an end-of-word marker and a pattern for words")
        self.end_of_word = model["end_of_word_suffix"]
        self.pattern = split["pattern"]["Regex"]
        self.ids = model["vocab"]
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        strings = {number: text for text, number in (self.ids | self.special).items()}
        self.strings = [strings.get(number, "") for number in range(max(strings) + 1)]
        self._prepare()

    def _prepare(self) -> None:
        self.characters = byte_characters()
        self._words = regex.compile(self.pattern)
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, array] = {}

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name not in ("_words", "_specials", "_known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def encode(self, text: str) -> array:
        """Ids of a text. A special token's own string in the text gives that token."""
        out = array("i")
        parts = self._specials.split(text) if self._specials else [text]
        for number, part in enumerate(parts):
            if number % 2:
                out.append(self.special[part])
                continue
            part = lower(unicodedata.normalize("NFC", part))
            spaced = regex.findall(r"\S+", part) if CONTROL_SEPARATORS.search(part) else part.split()
            for word in spaced:
                out.extend(self._known.get(word) or self._remember(word))
        return out

    def _remember(self, spaced: str) -> array:
        found = array("i")
        for word in self._words.findall(spaced):
            found.extend(self.merge(word))
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        if len(spaced) < 100:
            self._known[spaced] = found
        return found

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by merging its neighbours in order of rank."""
        letters = [self.characters[byte] for byte in word.encode()]
        letters[-1] += self.end_of_word
        symbols = [self.ids[letter] for letter in letters]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = []

        def offer(left: int, right: int) -> None:
            merge = self.merges.get((symbols[left], symbols[right])) if left >= 0 and right < end else None
            if merge:
                heapq.heappush(queue, (merge[0], left, merge[1]))

        for left in range(end - 1):
            offer(left, left + 1)
        while queue:
            rank, left, merged = heapq.heappop(queue)
            right = after[left]
            if symbols[left] < 0 or right >= end or self.merges.get((symbols[left], symbols[right])) != (rank, merged):
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[right] < end:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [symbol for symbol in symbols if symbol >= 0]


def lower(text: str) -> str:
    """Lower case letter by letter: a sigma stays the same at the end of a word."""
    return text.replace("Σ", "σ").lower()


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be seen, else the next one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(byte if byte in seen else next(rest)) for byte in range(256)]


def read_vocabulary(path: str) -> BytePairs:
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_texts(docs: DataFrame, vocabulary: BytePairs, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of the tokens of each whole text in a column ``ids``, which replaces one of that name.

    A null or empty text has no tokens. Texts of any length are encoded whole: time grows with n log n at worst (a single
    word), memory with the longest text. All rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            flat, ends = array("i"), [0]
            for value in batch.column(text):
                flat.extend(shared.value.encode(value.as_py() or ""))
                ends.append(len(flat))
            yield _with_column(batch, ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                                   pa.array(np.frombuffer(flat, np.int32))))

    return docs.mapInArrow(encoded, _schema(docs, ids, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, vocabulary: BytePairs, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the vocabulary's strings of ``ids``, joined by spaces, in a column ``decoded``, which replaces one of
    that name. Null or no ids give an empty text; a null or unknown id in the list gives an empty string."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.strings)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = None
        for batch in batches:
            strings = pa.array([text + " " for text in [*shared.value, ""]]) if strings is None else strings
            column = batch.column(ids)
            flat = column.flatten()
            last = len(strings) - 1  # stands for null and unknown ids
            known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, last)).fill_null(False)
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy(), dtype=np.int64)])
            texts = joined(strings.take(pc.if_else(known, flat, last)), starts)
            yield _with_column(batch, decoded, pc.utf8_slice_codeunits(texts, 0, -1))

    return docs.mapInArrow(decode, _schema(docs, decoded, T.StringType()))


def _schema(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([field for field in docs.schema if field.name != name] + [T.StructField(name, kind)])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])
