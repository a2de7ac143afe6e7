"""Search over a card table: term checks, any-column regex filter, first k, batch search, envelopes.

Matching is always done by the JVM's regex engine (``regexp_like``), in regex mode with the term as typed
and in literal mode with the term quoted, so both modes share one notion of Unicode case folding. Batch search compares
plain ASCII terms as folded text instead, which finds the same documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.patterns import matches_any, mode_used, required_text, search_pattern, term_problem
from cardwright.spec import CURATED_FIELDS, DEFAULT_SPEC, CatalogSpec

# Characters outside ASCII that match an ASCII letter when case is ignored, and those letters.
FOLDS_TO_ASCII = ("\u0130\u0131\u017f\u212a", "iisk")
# Plain terms of this length or more are looked up by their rarest run of this many characters.
GRAM = 3


class InvalidSearchTerm(ValueError):
    """A term that cannot be searched; ``reason`` is missing, bad_mode, leading_quantifier,
    trailing_backslash or invalid."""

    def __init__(self, term: str | None, mode: str | None, reason: str):
        super().__init__(f"cannot search {term!r} in mode {mode!r}: {reason}")
        self.term, self.mode, self.reason = term, mode, reason


def check_term(spark: SparkSession, term: str | None, mode: str | None = "regex") -> str:
    """Validate one term before any scan and return the Java pattern it is matched with."""
    row = spark.range(1).select(
        F.lit(term).cast("string").alias("t"), mode_used(F.lit(mode).cast("string")).alias("m")
    ).select(term_problem(F.col("t"), F.col("m")).alias("why"), search_pattern(F.col("t"), F.col("m")).alias("p"),
             F.col("m")).first()
    if row["why"] is not None:
        raise InvalidSearchTerm(term, mode, row["why"])
    return row["p"]


def where_any(df: DataFrame, columns: tuple[str, ...], pattern: str | Column) -> DataFrame:
    """Rows where any of ``columns``, each on its own, contains a match of ``pattern``; each row at most once."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return df.where(matches_any([F.col(c) for c in columns], pat))


def first(df: DataFrame, k: int, order: tuple[str, ...]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a top-k: each partition sends at most k rows)."""
    return df.orderBy(*order).limit(k)


def search(docs: DataFrame, term: str | None, mode: str | None = "regex", spec: CatalogSpec = DEFAULT_SPEC,
           order: tuple[str, ...] = ("_id",), k: int | None = None) -> DataFrame:
    """The first k documents whose search columns match ``term``. The term is checked before the scan."""
    pattern = check_term(docs.sparkSession, term, mode)
    return first(where_any(docs, spec.search_columns, pattern), spec.k if k is None else k, order)


def match_count(docs: DataFrame, term: str | None, mode: str | None = "regex",
                spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Number of matching documents before any cut, as a one-row DataFrame."""
    pattern = check_term(docs.sparkSession, term, mode)
    return where_any(docs, spec.search_columns, pattern).agg(F.count(F.lit(1)).alias("matches"))


def term_checks(requests: DataFrame, term_col: str = "search_param", mode_col: str = "mode") -> DataFrame:
    """Distinct (term, mode_used) pairs of a request table, with ``valid`` and the rejection ``reason``."""
    pairs = requests.select(F.col(term_col).alias("term"), mode_used(F.col(mode_col)).alias("mode_used")).distinct()
    reason = term_problem(F.col("term"), F.col("mode_used"))
    return pairs.select("term", "mode_used", reason.isNull().alias("valid"), reason.alias("reason"))


PLAIN_TERM = r"^[\x20-\x7E]*\z"
REGEX_META = r"[\\^$.|?*+()\[\]{}]"


def folded(value: Column) -> Column:
    """Text in which a lower-case ASCII term stands wherever it matches ``value`` with case ignored."""
    return F.lower(F.translate(value, *FOLDS_TO_ASCII))


def match_keys(terms: DataFrame) -> DataFrame:
    """Valid (term, mode_used) pairs with ``_key``, equal for pairs that match exactly the same documents, and what that
    key is matched with: ``_plain``, a lower-case text, or else ``_pattern``. Plain are printable ASCII terms that are
    searched literally or hold no regex metacharacter. ``_required`` lists texts that every match contains, one a line."""
    valid = terms.where("valid").select("term", "mode_used")
    plain = F.when(F.col("term").rlike(PLAIN_TERM) & ((F.col("mode_used") == "literal") | ~F.col("term").rlike(REGEX_META)),
                   F.lower("term"))
    return valid.select(
        "term", "mode_used", plain.alias("_plain"),
        F.coalesce(F.concat(F.lit("plain:"), plain), F.concat("mode_used", F.lit(":"), "term")).alias("_key"),
        F.when(plain.isNull(), search_pattern(F.col("term"), F.col("mode_used"))).alias("_pattern"),
        F.coalesce(plain, required_text(F.col("term"), F.col("mode_used"))).alias("_required"))


def key_hits(docs: DataFrame, keyed: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Every (_key, document) match; ``docs`` has a unique ``_id``.

    A key is compared only with the documents that hold the rarest run of three characters that all its matches contain.
    Keys without such a run, which match a large part of all documents or are mostly wildcards, are tested on every one.

    The runs of all documents take far more room than their files, from which Spark estimates whether a join side is small
    enough for every executor. So these joins ask for a merge.
    """
    runs = F.filter(_grams(F.col("_required")), lambda run: ~F.contains(run, F.lit("\n")))
    keys = keyed.select("_key", "_plain", "_pattern", runs.alias("_runs")).distinct()
    names = [f"_folded_{c}" for c in spec.search_columns]
    texts = docs.withColumns({name: folded(F.col(c)) for name, c in zip(names, spec.search_columns)})
    holds = reduce(or_, [F.coalesce(F.contains(F.col(name), F.col("_plain")), F.lit(False)) for name in names])

    matches = F.when(F.col("_plain").isNotNull(), holds).otherwise(
        matches_any([F.col(c) for c in spec.search_columns], F.col("_pattern")))

    has_runs = F.size("_runs") > 0
    doc_grams = texts.select("_id", F.explode(F.array_distinct(F.concat(*[_grams(F.col(n)) for n in names]))).alias("_gram"))
    frequency = doc_grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    rarest = keys.where(has_runs).select("_key", "_plain", "_pattern", F.explode("_runs").alias("_gram")) \
        .join(frequency.hint("merge"), "_gram", "left").groupBy("_key", "_plain", "_pattern") \
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "_gram")).alias("_rarest")) \
        .select("_key", "_plain", "_pattern", "_rarest._gram")
    looked_up = doc_grams.hint("merge").join(rarest, "_gram").drop("_gram").join(texts.hint("merge"), "_id").where(matches)

    # A join without an equality needs one side on every executor. It is the terms, so documents are read in place.
    tested = texts.join(F.broadcast(keys.where(~has_runs).drop("_runs")), matches)
    columns = [*docs.columns, "_key"]
    return looked_up.select(*columns).union(tested.select(*columns))


def _grams(text: Column) -> Column:
    """Distinct runs of GRAM characters; none for null or shorter texts."""
    runs = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    return F.array_distinct(F.coalesce(runs, F.array().cast("array<string>")))


def term_hits(docs: DataFrame, terms: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Every (term, mode_used, document) match, for valid terms only."""
    keyed = match_keys(terms)
    hits = key_hits(docs, keyed, spec)
    return hits.join(keyed.select("term", "mode_used", "_key"), "_key").drop("_key")


def ranked_hits(hits: DataFrame, k: int = 20, order: tuple[str, ...] = ("_id",),
                by: tuple[str, ...] = ("term", "mode_used")) -> DataFrame:
    """The first k hits per group, ranked 1..k in ``order``. Spark limits each group before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def search_many(docs: DataFrame, terms: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """First k documents per valid term: (term, mode_used, rank, _id). Terms that share a match key are
    searched once; the first k are cut per key and then given to each of its terms."""
    keyed = match_keys(terms)
    hits = key_hits(docs.select("_id", *spec.search_columns), keyed, spec)
    top = ranked_hits(hits, spec.k, by=("_key",))
    return top.join(keyed.select("term", "mode_used", "_key"), "_key").select(
        "term", "mode_used", F.col("rank").cast("int"), "_id")


def term_match_counts(docs: DataFrame, terms: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Matches before the cut for every term of ``terms``; null for invalid terms, 0 for no hit."""
    keyed = match_keys(terms)
    hits = key_hits(docs.select("_id", *spec.search_columns), keyed, spec)
    per_key = hits.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    counts = keyed.join(per_key, "_key").select(F.col("term").alias("_term"), F.col("mode_used").alias("_mode"), "_n")
    joined = terms.join(counts, F.col("term").eqNullSafe(F.col("_term")) & (F.col("mode_used") == F.col("_mode")),
                        "left")
    return joined.select("term", "mode_used", "valid", "reason",
                         F.when(F.col("valid"), F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("matches"))


def nest(hits: DataFrame, keys: DataFrame, by: tuple[str, ...] = ("term", "mode_used"),
         fields: tuple[str, ...] = ("_id",) + CURATED_FIELDS, rank: str = "rank",
         field: str = "cards") -> DataFrame:
    """Wrap each key's hits as the JSON text ``{"cards": [...]}`` in rank order; null members omitted.
    Keys without hits get an empty array. Each group holds at most k hits."""
    grouped = hits.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("_r"), F.struct(*fields).alias("_doc")))).alias("_l"))
    cards = F.transform(F.coalesce(F.col("_l"), F.array()), lambda e: e["_doc"])
    joined = keys.select(*by).join(grouped, list(by), "left")
    return joined.select(*by, F.to_json(F.struct(cards.alias(field))).alias("result"))
