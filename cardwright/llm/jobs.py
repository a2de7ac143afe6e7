"""Jobs over a folder of tables: each applies one corpus operator to a whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm import (alignment, boilerplate, byte_pairs, contamination, divergence, mixing, personal_data, quality,
                            simhash, sketches, substrings, webpages)
from cardwright.llm.saved import new_folder, saved
from cardwright.sources.tables import table_path

#: A document is accepted from this quality score on.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def site_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_site_lines(docs).select("doc_id", "source", "line_count", "line_drops", "text")


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of the document with its second half replaced from the next one."""
    docs = _table(spark, tables_dir, "documents") \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = sketches.with_next(docs.withColumn("hashes", sketches.sketch(F.col("text"))))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    no_text = sketches.sketch(F.lit(""))
    return pairs.withColumn("edited", edited).withColumn("edited_hashes", sketches.sketch(F.col("edited"))).select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.sketch_text(F.col("hashes")).alias("fingerprint"),
        sketches.sketch_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        sketches.containment(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        sketches.containment(F.col("hashes"), F.coalesce("next_hashes", no_text)).alias("near_next"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    return substrings.drop_repeated_passages(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", "kept_sha256")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    weights = quality.train(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, weights).select(
        "doc_id", quality.is_held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix with fixed shares for the sources."""
    return mixing.plan_mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return webpages.extract_main_text(_table(spark, tables_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a test item that the document holds, with the alignment score."""
    return contamination.find_contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the strict spans' digest and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size("base") - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word shares of each language's sources lie apart, and the words that set each source apart."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level (a) and a piece tokenizer (b), side by side. The folder of tokenizer files
    defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = alignment.read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = alignment.align_tokens(docs, pair).select("*", digest).drop("groups")
    return alignment.count_links(saved(aligned, new_folder(docs, "aligned"))).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        "groups_sha256")


def byte_pair_codes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as tokens of a lower-case vocabulary, and as the text that they decode to, both as digests. The folder
    of tokenizer files defaults to the environment variable TOKENIZER_DIR."""
    vocabulary = byte_pairs.read_vocabulary(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = byte_pairs.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return byte_pairs.decode_ids(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
