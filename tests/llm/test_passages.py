import hashlib
import random

from cardwright.llm.simhash import drop_near_duplicates, near_duplicates
from cardwright.llm.substrings import drop_repeated_passages


def brute_force(rows, window):
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        words = text.split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i: i + window]), doc_id)
    for doc_id, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i: i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(3)
    word = lambda: f"w{pick.randrange(40)}"
    shared = [" ".join(word() for _ in range(n)) for n in (9, 10, 11, 37)]
    rows = [(i, " ".join(pick.choice([*shared, word(), word(), "same same same same same same same same same same same"])
                         for _ in range(pick.randrange(25)))) for i in range(60)]
    rows += [(100 + i, rows[7 * i][1]) for i in range(8)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_force(rows, 10)


def test_passages_of_odd_rows(spark, odd_docs):
    got = drop_repeated_passages(odd_docs).collect()
    assert len(got) == odd_docs.count()
    removed = {(r.doc_id, r.n_words): r.n_removed for r in got}
    assert removed[0, 0] == 0 and removed[5, 300] == 300 and removed[4, 300] == 0 and removed[7, 30_000] == 0
    assert drop_repeated_passages(odd_docs.limit(0)).count() == 0


def test_near_duplicates_follow_links(spark, odd_docs):
    base = [f"word{i}" for i in range(400)]
    rows = [(10, " ".join(base)), (11, " ".join(base[:399] + ["other"])), (12, " ".join(base).upper()), (3, "quite another text"),
            (20, None), (21, "")]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[12].fingerprint == got[10].fingerprint and got[12].component_id == 10
    near = bin(int(got[10].fingerprint, 16) ^ int(got[11].fingerprint, 16)).count("1") <= 4
    assert (got[11].component_id == 10) == near
    assert got[3].component_id == 3 and got[21].component_id == 20 and got[20].fingerprint == "0" * 16
    kept = [r.doc_id for r in drop_near_duplicates(odd_docs).collect()]
    assert sorted(kept, key=str) == [0, 3, 4, 4, 6, 7, None]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_bit_sliced_search_equals_all_pairs(spark):
    from cardwright.llm.components import connected_components
    from cardwright.llm.simhash import near_pairs

    pick = random.Random(5)
    values = []
    for _ in range(120):  # chains of values, each a few bits from the last
        value = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            values.append(value)
            for _ in range(pick.randrange(1, 7)):
                value ^= 1 << pick.randrange(64)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    roots = {v: v for v in values}
    changed = True
    links = [(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    while changed:
        changed = False
        for a, b in links:
            low = min(roots[a], roots[b])
            changed |= roots[a] != low or roots[b] != low
            roots[a] = roots[b] = low
    found = connected_components(near_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), 4)).collect()
    assert {v: r for v, r in roots.items()} == {v: v for v in values} | {r.node: r.root for r in found}
