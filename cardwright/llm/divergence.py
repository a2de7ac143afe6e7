"""How the words of a language's sources differ from each other and from the language as a whole.

Every source gives each term of its language a share. Terms are dealt into blocks, and in a block the counts of one source
are the leaves of a segment tree. Equal subtrees are one node for all sources, so long runs of terms that a source never
uses are shared. Two sources are compared by walking both trees at once; equal pairs of nodes are priced once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved
from cardwright.llm.words import Words, mix, text_slices

#: Terms are runs of letters A to Z and of characters beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: Shares are counted in billionths.
WHOLE_STEPS = (1000, 1000, 1000)
#: Terms of one block, about; a task holds the counts of one block for every source of a language.
BLOCK_TERMS = 2048
COUNTS = "lang string, source string, term string, count long, docs long"
PRICES = "lang string, source string, part string, item string, value long"


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) from ``docs`` (text, lang, source; null: empty).

    A language keeps the V terms (A-Z lower-cased) that ``least_docs`` of its rows hold. A source with ``count`` of a term
    and N kept terms in all gives it the share p = 1 + floor(10^9 (count + 1) / (N + V)); so does the language as a whole.
    The distance of p from q is floor((p - q)^2 / q).

    - part ``pair``: for every other source of the language, the sum of the distances from its shares over all kept terms.
    - part ``term``: the ``top_terms`` terms that the source uses more than its language does, by that distance.

    Ranks start at 1 for the largest value; ties go by item. All arithmetic is exact up to 9 * 10^15 terms a language. Rows
    that repeat count as often as they occur. A source without terms takes part with count 0 throughout; a language without
    kept terms has pairs of value 0. An empty table gives an empty result.
    """
    counts = saved(docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")), "text")
                   .mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term")
                   .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), new_folder(docs, "term-counts"))
    terms = counts.where("term is not null").groupBy("lang", "term") \
        .agg(F.sum("count").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    terms = saved(terms.drop("docs"), new_folder(docs, "kept-terms"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("everything"))
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").fillna(0, ["kept", "everything"])
    blocks = F.greatest(F.lit(1), F.ceil(F.col("kept") / BLOCK_TERMS))

    placed = terms.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks)).select("lang", "term", "block", "total")
    used = saved(counts.join(placed, ["lang", "term"]).select("lang", "block", "source", "term", "count"), new_folder(docs, "used-terms"))
    own = groups.join(used.groupBy("lang", "source").agg(F.sum("count").alias("count")), ["lang", "source"], "left")
    totals = own.select("lang", "kept", blocks.alias("blocks"), "source", F.coalesce("count", F.lit(0)).alias("count")) \
        .union(groups.select("lang", "kept", blocks, F.lit(None), "everything").distinct())
    # A row without a term has the total of its source; a row without a source belongs to the language as a whole.
    rows = totals.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                         F.lit(None).cast("string").alias("term"), "count", "kept") \
        .union(used.withColumn("kept", F.lit(0))) \
        .union(placed.select("lang", "block", F.lit(None), "term", "total", F.lit(0)))
    prices = saved(rows.groupBy("lang", "block").applyInArrow(lambda table: _block_prices(table, top_terms), PRICES), new_folder(docs, "prices"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = prices.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = prices.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and rows of each term per language and source, and one row without a term per such group."""
    for batch in text_slices(batches, "text"):
        words = Words(batch.column("text"), LETTERS, fold_case=True)
        names = [batch.column(name).dictionary_encode() for name in ("lang", "source")]
        lang, source = (name.indices.to_numpy().astype(np.uint64) for name in names)
        group = lang * np.uint64(len(names[1].dictionary)) + source
        first_rows = np.unique(group, return_index=True)[1]
        rows = words.rows()
        keys = words.hashes + mix(group[rows] + np.uint64(1))
        _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        held = np.bincount(np.unique(rows * len(first) + which) % max(1, len(first)), minlength=len(first))
        of = np.concatenate([rows[first], first_rows])
        zeros = np.zeros(len(first_rows), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(of)), batch.column("source").take(pa.array(of)),
             pa.concat_arrays([words.texts(first), pa.nulls(len(zeros), pa.string())]),
             pa.array(np.concatenate([count, zeros])), pa.array(np.concatenate([held, zeros]))],
            ["lang", "source", "term", "count", "docs"])


class SharedTrees:
    """Segment trees over the rows of a matrix of counts. ``levels[k]`` has the (left, right) children of each node k + 1
    levels above the leaves; equal subtrees are one node. ``leaves`` has the counts, ``roots`` the top node of each row."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)  # -1: no term stands here
        padded[:, : counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes, self.levels = nodes.reshape(padded.shape), []
        self.empty = [self.leaves <= 0]  # per level, the nodes without a single occurrence
        while nodes.shape[1] > 1:
            size = len(self.empty[-1])
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // size, pairs % size))
            self.empty.append(self.empty[-1][pairs // size] & self.empty[-1][pairs % size])
            nodes = above.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def distances(self, own: int, others: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distance of row ``own`` from each of ``others``, and theirs from it, summed over all terms."""
        which, left, right = np.arange(len(others)), np.full(len(others), self.roots[own]), self.roots[others]
        ways = []
        for depth in range(len(self.levels) - 1, -1, -1):
            below, size = self.levels[depth], len(self.empty[depth])
            keys = np.concatenate([(which * size + side[left]) * size + side[right] for side in below])
            keys, way = np.unique(keys, return_inverse=True)  # each pair of nodes once for each two sources
            ways.append(way.reshape(2, -1))
            which, left, right = keys // (size * size), keys // size % size, keys % size
        a, b = self.leaves[left], self.leaves[right]
        p, q = share(a, totals[own]), share(b, totals[others[which]])
        there = a >= 0
        sums = [np.where(there, distance(p, q), 0), np.where(there, distance(q, p), 0)]
        for way in reversed(ways):
            sums = [one[way[0]] + one[way[1]] for one in sums]
        return sums[0], sums[1]

    def used(self, own: int, whole: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where row ``own`` has a count, that count and the one of row ``whole``; empty subtrees are passed over."""
        place, left, right = np.zeros(1, np.int64), self.roots[[own]], self.roots[[whole]]
        for depth in range(len(self.levels), -1, -1):
            some = ~self.empty[depth][left]
            place, left, right = place[some], left[some], right[some]
            if depth:
                below = self.levels[depth - 1]
                place = np.concatenate([2 * place, 2 * place + 1])
                left, right = (np.concatenate([side[nodes] for side in below]) for nodes in (left, right))
        return place, self.leaves[left], self.leaves[right]


def share(count: np.ndarray, total) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), by long division, so that no product passes 64 bits."""
    total = np.maximum(total, 1)
    out, rest = divmod(count + 1, total)
    for step in WHOLE_STEPS:
        digit, rest = divmod(rest * step, total)
        out = out * step + digit
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(q, 1)


def _block_prices(table: pa.Table, top_terms: int) -> pa.Table:
    lang = table.column("lang")[0].as_py()
    rows = table.select(["source", "term", "count", "kept"]).to_pandas()
    totals = rows[rows.term.isna()].sort_values("source", na_position="last")
    names, total = totals.source.tolist(), totals["count"].to_numpy() + totals.kept.to_numpy()
    whole = rows[rows.source.isna() & rows.term.notna()]
    # Frequent terms first: sources then have long runs of rare terms with equal counts.
    whole = whole.sort_values(["count", "term"], ascending=[False, True])
    terms = whole.term.tolist()
    of_term = {term: place for place, term in enumerate(terms)}
    of_source = {name: place for place, name in enumerate(names[:-1])}
    counts = np.zeros((len(names), len(terms)), np.int64)
    counts[-1] = whole["count"]
    used = rows[rows.source.notna() & rows.term.notna()]
    counts[used.source.map(of_source).to_numpy(np.int64), used.term.map(of_term).to_numpy(np.int64)] = used["count"]
    by_text = np.empty(len(terms), np.int64)
    by_text[sorted(range(len(terms)), key=lambda place: terms[place].encode())] = np.arange(len(terms))

    trees, out = SharedTrees(counts), []
    for own, name in enumerate(names[:-1]):
        others = np.arange(own + 1, len(names) - 1)
        if len(others):
            there, back = trees.distances(own, others, total)
            for other, a, b in zip(others, there.tolist(), back.tolist()):
                out += [(lang, name, "pair", names[other], a), (lang, names[other], "pair", name, b)]
        place, count, count_whole = trees.used(own, len(names) - 1)
        p, q = share(count, total[own]), share(count_whole, total[-1])
        value, above = distance(p, q), p > q
        best = np.lexsort((by_text[place], -value, ~above))[: min(top_terms, above.sum())]
        out += [(lang, name, "term", terms[place[n]], int(value[n])) for n in best]
    columns = zip(*out) if out else [[]] * 5
    kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])
