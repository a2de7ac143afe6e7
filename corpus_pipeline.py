"""Turn raw documents into a training corpus: five stages, each written as Parquet before the next one reads it.

    python corpus_pipeline.py TABLES_DIR TARGET_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm import boilerplate, contamination, mixing, quality, simhash
from cardwright.llm.jobs import LEAST_QUALITY
from cardwright.sources import storage
from cardwright.sources.tables import table_path


#: Bytes that Spark hands to a Python worker at once, however long the texts are. Executors hold several copies of them.
BYTES_AT_ONCE = 2 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled documents of the tables folder."""
    _small_batches(spark)
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    weights = quality.train(labelled, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.keep_good(docs, weights, LEAST_QUALITY)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages; n_chars follows the text."""
    cleaned = boilerplate.drop_site_lines(docs).select(*docs.columns)
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in four bits or fewer."""
    _small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited."""
    _small_batches(spark)
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source contributes its share of words."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_site_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_test_items),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the documents of a tables folder. Stages are kept in the cluster's shared folder."""
    folder = storage.new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
