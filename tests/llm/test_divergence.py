import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cardwright.llm.divergence import SharedTrees, audit_sources, share


def expected(rows, least_docs=3, top_terms=200):
    """The same report in plain Python."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(upper))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= least_docs)
        mine = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(mine.values(), Counter()))
        ps = {s: shares(c) for s, c in mine.items()}
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in ps.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other.encode()) for other, q in ps.items() if other != source]
            best = [(-far(p[t], whole[t]), t.encode()) for t in kept if mine[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top_terms])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_report_equals_plain_python(spark, odd_docs, sf001):
    tables = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source")
    # Made-up rows: a language without terms, a source without terms, ties, letters beyond ASCII.
    more = spark.createDataFrame([("12 34", "xx", "a"), (None, "xx", None), ("Ärger ÄRGER ärger B b b", "de", "s"), ("", None, "s"),
                                  *[("tie one two", "yy", s) for s in "abcab"], ("", "yy", "empty")], tables.schema)
    for docs in (tables, odd_docs.select("text", "lang", "source").union(more)):
        got = audit_sources(docs.withColumn("count", F.lit("clashing name")))
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(row) for row in got.collect()]
        assert len(got) == len(set(got)) and set(got) == expected([tuple(row) for row in docs.collect()])
    assert audit_sources(tables.limit(0)).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.zeros((3, 1 << 12), np.int64)
    counts[0, 0], counts[1, 0], counts[2, -1] = 5, 5, 1
    trees = SharedTrees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert all(len(left) <= 3 for left, _ in trees.levels)


def test_shares_of_large_counts_are_exact():
    counts, total = [0, 7, 10**15 - 3], 2 * 10**15 + 1
    assert share(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
