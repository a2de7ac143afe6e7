"""Curate raw snapshot lines continuously as they land in the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwright.operators.cards import curate
from cardwright.spec import CURATED_SCHEMA, RAW_LINE_SCHEMA, ZONE_PARTITIONS


def start_curate_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the raw line files under ``source`` through curation into a curated Parquet sink.

    Curation is stateless per line, so the file sink's commit log alone gives exactly-once output: each
    line's cards appear once per time the line is stored.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    curated = curate(reader.parquet(source))
    writer = (curated.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink).partitionBy(*ZONE_PARTITIONS))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_curated_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed output of the curate stream (the sink's metadata log hides uncommitted files)."""
    return spark.read.schema(CURATED_SCHEMA).parquet(sink).select(*CURATED_SCHEMA.fieldNames())
