"""Answer logged searches continuously as the request log arrives, each distinct term once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions.patterns import mode_used
from cardwright.operators import search as S
from cardwright.sources import storage
from cardwright.spec import SEARCH_LOG_SCHEMA

HITS_SCHEMA = "term string, mode_used string, rank int, _id string"


def start_search_stream(spark: SparkSession, docs: DataFrame, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream request-log files under ``source`` and append the first k hits of every term not seen before.

    Seen (term, mode) pairs are the stream's deduplication state, kept in the checkpoint, so a term seen
    again later, in any session or hours late, adds nothing. Each micro-batch's hits go to a folder named by
    the batch id and are overwritten if the batch is replayed.
    """
    reader = spark.readStream.schema(SEARCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pairs = (reader.parquet(source)
             .select("search_param", mode_used(F.col("mode")).alias("mode"))
             .dropDuplicates(["search_param", "mode"]))

    def answer(batch: DataFrame, batch_id: int) -> None:
        hits = S.search_many(docs, S.term_checks(batch))
        hits.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id:010d}")

    writer = (pairs.writeStream.outputMode("append").foreachBatch(answer)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_search_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All hits answered by the search stream so far."""
    if not storage.exists(spark, sink):
        return spark.createDataFrame([], HITS_SCHEMA)
    return spark.read.schema(HITS_SCHEMA).parquet(sink).select("term", "mode_used", "rank", "_id")
