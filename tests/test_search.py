import pytest
from pyspark.sql import functions as F

from cardwright.functions.patterns import required_text
from cardwright.operators import search as S
from cardwright.plans import search as jobs
from cardwright.streaming.search import start_search_stream
from fixtures import curated_docs

CASES = [
    ("", "regex", ["1.0", "1.1", "1.2", "2.0", "2.1", "2.2"]),
    ("drake", "regex", ["1.0", "1.1"]),
    ("æther", "regex", ["1.1"]),
    ("ember", "regex", []),
    ("dragon", "regex", []),
    ("^bog", "regex", ["2.0", "2.1"]),
    ("flying", "regex", ["1.0"]),
    ("it..flying", "regex", []),
    ("well.*draw", "regex", []),
    ("{T}", "regex", ["1.0"]),
    ("ra{1}t", "regex", ["2.0", "2.1"]),
    ("+1/+1", "literal", ["1.0"]),
    ("ÆTHER", "literal", ["1.1"]),
]


@pytest.mark.parametrize("term,mode,hits", CASES)
def test_search_cases(spark, term, mode, hits):
    got = [r["_id"] for r in S.search(curated_docs(spark), term, mode).collect()]
    assert got == hits


@pytest.mark.parametrize("term,reason", [("+1/+1", "leading_quantifier"), ("{1}{U}", "leading_quantifier"),
                                         ("(", "invalid"), ("[", "invalid"), ("\\", "trailing_backslash"),
                                         (None, "missing")])
def test_bad_terms_fail_before_the_scan(spark, term, reason):
    with pytest.raises(S.InvalidSearchTerm) as err:
        S.search(curated_docs(spark), term, "regex")
    assert err.value.reason == reason


def test_null_fields_never_match_and_empty_term_needs_a_field(spark):
    docs = spark.createDataFrame([("a", None, None, None), ("b", None, "", None)], "_id string, name string, text string, artist string")
    assert [r["_id"] for r in S.search(docs, "", "regex").collect()] == ["b"]


def test_first_k_keeps_order(spark):
    docs = spark.createDataFrame([(f"{i:03d}", "x", None, None) for i in range(50)], "_id string, name string, text string, artist string")
    got = [r["_id"] for r in S.search(docs, "x").collect()]
    assert got == [f"{i:03d}" for i in range(20)]


def _terms(spark, pairs):
    return S.term_checks(spark.createDataFrame(pairs, "search_param string, mode string"))


def test_term_checks(spark):
    pairs = [("drake", "regex"), ("drake", " Regex "), ("(", None), ("(", "literal"), (None, "regex"), ("x", "fuzzy"),
             ("a\\\\", "regex"), ("{2}x", "regex")]
    got = {(r["term"], r["mode_used"]): r["reason"] for r in _terms(spark, pairs).collect()}
    assert got == {("drake", "regex"): None, ("(", "regex"): "invalid", ("(", "literal"): None,
                   (None, "regex"): "missing", ("x", "fuzzy"): "bad_mode", ("a\\\\", "regex"): None,
                   ("{2}x", "regex"): "leading_quantifier"}


def test_search_many_equals_single_search_per_term(spark):
    docs = curated_docs(spark)
    pairs = [(t, m) for t, m, _ in CASES] + [("Drake", "regex"), ("drake ", "regex"), ("(", "regex")]
    many = S.search_many(docs, _terms(spark, pairs)).collect()
    for term, mode in pairs:
        got = [r["_id"] for r in sorted((r for r in many if r["term"] == term and r["mode_used"] == mode),
                                        key=lambda r: r["rank"])]
        if term == "(":
            assert got == []
            continue
        assert got == [r["_id"] for r in S.search(docs, term, mode).collect()]


def test_hits_ranked_per_term_equal_search_many(spark):
    docs = curated_docs(spark)
    terms = _terms(spark, [(t, m) for t, m, _ in CASES])
    whole = S.search_many(docs, terms)
    hits = S.term_hits(docs.select("_id", "name", "text", "artist"), terms)
    ranked = S.ranked_hits(hits, 20).select("term", "mode_used", F.col("rank").cast("int"), "_id")
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, whole.collect()))


def test_case_variants_share_a_key_only_when_plain(spark):
    pairs = [("Drake", "regex"), ("drake", "literal"), ("DRAKE", None), ("\\W", "regex"), ("\\w", "regex"),
             ("Æther", "regex"), ("æther", "regex"), ("drake ", "regex")]
    keys = {(r["term"], r["mode_used"]): r["_key"] for r in S.match_keys(_terms(spark, pairs)).collect()}
    assert keys[("Drake", "regex")] == keys[("drake", "literal")] == keys[("DRAKE", "regex")]
    assert keys[("\\W", "regex")] != keys[("\\w", "regex")]
    assert keys[("Æther", "regex")] != keys[("æther", "regex")]
    assert keys[("drake ", "regex")] != keys[("drake", "literal")]


def test_envelope_nests_hits_and_keeps_empty(spark):
    import json
    docs = curated_docs(spark)
    terms = _terms(spark, [("drake", "regex"), ("ember", "regex")])
    hits = S.search_many(docs, terms).join(docs, "_id")
    out = {r["term"]: json.loads(r["result"]) for r in S.nest(hits, terms.where("valid")).collect()}
    assert out["ember"] == {"cards": []}
    assert [c["_id"] for c in out["drake"]["cards"]] == ["1.0", "1.1"]
    assert out["drake"]["cards"][1]["name"] == "Æther Well"


def test_match_counts(spark):
    docs = curated_docs(spark)
    terms = _terms(spark, [("", "regex"), ("^bog", "regex"), ("ember", "regex"), ("+1/+1", "regex")])
    got = {r["term"]: (r["valid"], r["matches"]) for r in S.term_match_counts(docs, terms).collect()}
    assert got == {"": (True, 6), "^bog": (True, 2), "ember": (True, 0), "+1/+1": (False, None)}


def test_term_usage_counts_requests_sessions_and_late(spark):
    import datetime as dt
    from cardwright.plans.search import term_usage
    t0 = dt.datetime(2026, 12, 1, 10, 0)
    late = dt.datetime(2026, 12, 2, 10, 0)
    # Made-up request log: a repeated line, two sessions, one late request, a missing mode.
    rows = [(1, t0, t0, "bog", "regex"), (1, t0, t0, "bog", "regex"), (2, t0, late, "bog", None),
            (2, late, late, "bog", "literal"), (3, t0, t0, None, "regex")]
    log = spark.createDataFrame(rows, "session_id bigint, ts timestamp, logged_at timestamp, search_param string, mode string")
    got = {(r["term"], r["mode_used"]): (r["requests"], r["sessions"], r["late_requests"])
           for r in term_usage(log).collect()}
    assert got == {("bog", "regex"): (2, 2, 1), ("bog", "literal"): (1, 1, 0), (None, "regex"): (1, 1, 0)}


def test_patterns_are_looked_up_by_texts_that_matches_contain(spark):
    terms = {
        "draw a card.": ["draw a card"], "^drake$": ["drake"], "flyi?ng": ["fly", "ng"], "ab{2}cde": ["a", "cde"],
        "red (ring|bolt)+ now": ["red ", " now"], "((a|b)c)*def": ["def"], "{T}: add": ["{t}: add"], "a|b": [], r"\bdrake": [],
        "[xy]drake": [], "(?x)a b c": [], "æther well": ["ther well"], "dra+ke": ["dr", "ke"], "a*?bcd": ["bcd"],
    }
    rows = spark.createDataFrame([(t,) for t in terms], "term string") \
        .select("term", required_text(F.col("term"), F.lit("regex")).alias("texts")).collect()
    assert {r.term: [t for t in r.texts.split("\n") if t] for r in rows} == terms


def test_batch_search_of_patterns_equals_single_searches(spark):
    values = ["Ash Drake", "ash drakke", "Red ring now", "red now", "red ringbolt now", "{T}: Add {G}", "ÆTHER WELL", "æther  well",
              "draw a card", "Draw a card!", "Draw a card.\n", "abbcde", "aBcDe", "Kite flying", "flyng", "", "xyz\nend"]
    docs = spark.createDataFrame([(f"{i:02d}", v, None, values[-i]) for i, v in enumerate(values)],
                                 "_id string, name string, text string, artist string")
    terms = ["dra+ke", "drak*e", "^ash.drake$", "red (ring|bolt)* ?now", "red (ring|bolt)+ now", "{t}: add", "æther well",
             "æther +well", "card.", "card.$", "ab{2}cde", "ab{1,}cde", "kite.fl", "flyi?ng", "z.end", "z$", "drake|xyz", r"\bnow", "[ae]sh"]
    asked = S.term_checks(spark.createDataFrame([(t, m) for t in terms for m in ("regex", "literal")], "search_param string, mode string"))
    found = {}
    for row in S.search_many(docs, asked).collect():
        found.setdefault((row.term, row.mode_used), set()).add(row["_id"])
    for term in terms:
        for mode in ("regex", "literal"):
            assert found.get((term, mode), set()) == {r["_id"] for r in S.search(docs, term, mode).collect()}, (term, mode)


def broadcast_parts(df):
    """The parts of a query's plan whose rows are sent to every executor."""
    parts, depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at > depth:
            parts[-1] += line
        else:
            depth = None
            if "BroadcastExchange" in line:
                parts.append(line)
                depth = at
    return parts


@pytest.fixture()
def served(spark, scratch):
    # Made-up requests.
    curated_docs(spark).write.parquet(f"{scratch}/published_cards.parquet")
    spark.sql("""SELECT 1L AS session_id, timestamp'2026-12-01 10:00:00' AS ts, timestamp'2026-12-01 10:00:01' AS logged_at,
                 term AS search_param, 'regex' AS mode FROM VALUES ('drake'), ('^bog'), ('') AS t(term)""") \
        .write.parquet(f"{scratch}/search_log.parquet")
    return scratch


@pytest.mark.parametrize("job", [
    "search_match_count", "search_many", "search_replay", "search_term_stats", "term_hit_counts",
])
def test_documents_are_not_sent_to_every_executor(spark, served, job):
    parts = broadcast_parts(getattr(jobs, job)(spark, served))
    assert parts and not any("artist#" in part for part in parts)


def test_stream_does_not_send_documents_to_every_executor(spark, served, monkeypatch):
    parts, search_many = [], S.search_many

    def watched(docs, terms):
        hits = search_many(docs, terms)
        parts.extend(broadcast_parts(hits))
        return hits

    monkeypatch.setattr(S, "search_many", watched)
    docs = spark.read.parquet(f"{served}/published_cards.parquet")
    start_search_stream(spark, docs, f"{served}/search_log.parquet", f"{served}/hits", f"{served}/checkpoint").awaitTermination()
    assert parts and not any("artist#" in part for part in parts)
