"""Search jobs over the served collection: one term, a fixed probe list, and every logged request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.patterns import mode_used
from cardwright.operators import search as S
from cardwright.operators import typing_runs
from cardwright.sources.tables import read_table
from cardwright.spec import CURATED_FIELDS, DEFAULT_SPEC

# Terms that exercise the search rules: empty, anchors, Unicode folding, literal braces, quantifiers,
# a field that is not searched, newlines, alternation, and two terms that must be rejected.
PROBE_TERMS = ("", "drake", "^bog", "æther", "{T}", "ra{1}t", "ember", "flying", "red (ring|bolt)",
               "it..flying", "+1/+1", "(")

DOC_COLUMNS = ("_id",) + CURATED_FIELDS


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_cards")


def search_cards(spark: SparkSession, tables_dir: str, term: str | None = "drake") -> DataFrame:
    """The first 20 served cards, in _id order, whose name, text or artist matches a regex term."""
    return S.search(_docs(spark, tables_dir), term, "regex").select(*DOC_COLUMNS)


def search_literal(spark: SparkSession, tables_dir: str, term: str | None = "+1/+1") -> DataFrame:
    """The first 20 served cards, in _id order, whose name, text or artist contains the term literally."""
    return S.search(_docs(spark, tables_dir), term, "literal").select(*DOC_COLUMNS)


def search_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-load search: the empty term, so the first 20 cards with any searchable field."""
    return S.search(_docs(spark, tables_dir), "", "regex").select(*DOC_COLUMNS)


def search_match_count(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = PROBE_TERMS) -> DataFrame:
    """Matches before the cut to 20 for each probe term; null for a term that would be rejected."""
    probe = spark.createDataFrame([(t, "regex") for t in terms], "search_param string, mode string")
    counts = S.term_match_counts(_docs(spark, tables_dir), S.term_checks(probe))
    return counts.select("term", "valid", "matches")


def _logged_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_checks(read_table(spark, tables_dir, "search_log"))


def term_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged (term, mode) pair with why it would be rejected."""
    return _logged_terms(spark, tables_dir)


def search_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 served cards for every distinct valid logged term: (term, mode_used, rank, _id)."""
    return S.search_many(_docs(spark, tables_dir), _logged_terms(spark, tables_dir))


def term_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many served cards match each valid logged term, before the cut to 20."""
    counts = S.term_match_counts(_docs(spark, tables_dir), _logged_terms(spark, tables_dir))
    return counts.where("valid").select("term", "mode_used", "matches")


def finished_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches that users finished typing, out of a log with one request per keystroke."""
    return typing_runs.finished_searches(read_table(spark, tables_dir, "search_log"))


def search_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON envelope the client receives for every valid logged term, empty array when no hit."""
    docs = _docs(spark, tables_dir)
    terms = _logged_terms(spark, tables_dir)
    hits = S.search_many(docs, terms).join(docs.hint("merge"), "_id")  # documents are far larger than their files
    return S.nest(hits, terms.where("valid"))


def search_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged request replayed: outcome, matches before the cut and rows returned."""
    log = read_table(spark, tables_dir, "search_log").distinct()
    terms = _logged_terms(spark, tables_dir)
    counts = S.term_match_counts(_docs(spark, tables_dir), terms)
    keyed = log.withColumn("_mode_used", mode_used(F.col("mode")))
    joined = keyed.join(counts, F.col("search_param").eqNullSafe(F.col("term"))
                        & (F.col("_mode_used") == F.col("mode_used")), "left")
    return joined.select(
        "session_id", "ts", "logged_at", "search_param", "mode",
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("rejected")).alias("outcome"),
        F.col("matches"),
        F.when(F.col("valid"), F.least(F.col("matches"), F.lit(DEFAULT_SPEC.k))).cast("int").alias("returned"),
    )


# A request logged more than this long after it was sent counts as late.
LATE_AFTER_SECONDS = 3600


def term_usage(requests: DataFrame) -> DataFrame:
    """Per distinct (term, mode_used): distinct requests, sessions, first and last send time, and late
    requests. Exact repeated log lines count once. Sessions are counted from (term, session) pairs
    aggregated first, so a term sent by every session is never gathered as raw rows into one task."""
    log = requests.distinct().withColumn("mode_used", mode_used(F.col("mode")))
    late = (F.col("logged_at").cast("long") - F.col("ts").cast("long")) > LATE_AFTER_SECONDS
    per_session = log.groupBy("search_param", "mode_used", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(late).alias("late"))
    return per_session.groupBy(F.col("search_param").alias("term"), "mode_used").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("late").cast("bigint").alias("late_requests"),
    )


def search_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct logged term is used and answered: requests, sessions, first and last time sent,
    late-logged requests, whether it is valid (and why not) and how many served cards it matches."""
    log = read_table(spark, tables_dir, "search_log")
    usage = term_usage(log)
    counts = S.term_match_counts(_docs(spark, tables_dir), S.term_checks(log)).select(
        F.col("term").alias("_t"), F.col("mode_used").alias("_m"), "valid", "reason", "matches")
    joined = usage.join(counts, F.col("term").eqNullSafe(F.col("_t")) & (F.col("mode_used") == F.col("_m")), "left")
    return joined.select("term", "mode_used", "requests", "sessions", "first_ts", "last_ts", "late_requests",
                         "valid", "reason", "matches")
