"""Finished searches of a log that has one request per keystroke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _extends(term: Column, before: Column) -> Column:
    """Whether a term is the one before it with more text at its end. An empty or missing term is never extended."""
    return F.coalesce((before != "") & (F.length(term) > F.length(before)) & F.startswith(term, before), F.lit(False))


def finished_searches(log: DataFrame) -> DataFrame:
    """One row per longest run of requests in which each extends the one before: the last term, when the run began and
    ended, and its number of requests.

    A session's requests are ordered by time, then term. Each hour of a session is cut into runs on its own, so a session
    that sends a large part of all requests is spread over many tasks. Only the first and last run of an hour can go on
    in another hour, and only these two are compared across a session.
    """
    requests = log.select("session_id", "ts", F.col("search_param").alias("term")).distinct() \
        .withColumn("hour", F.date_trunc("hour", "ts"))
    hour = Window.partitionBy("session_id", "hour")
    in_order = hour.orderBy("ts", "term")
    begins = (~_extends(F.col("term"), F.lag("term").over(in_order))).cast("int")
    request = F.struct("ts", "term")
    runs = requests.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order)) \
        .groupBy("session_id", "hour", "run") \
        .agg(F.min(request).alias("first"), F.max(request).alias("last"), F.count(F.lit(1)).alias("requests")) \
        .withColumn("last_run", F.max("run").over(hour))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))

    session = Window.partitionBy("session_id").orderBy("hour", "run")
    goes_on = (F.col("run") == 1) & _extends(F.col("first.term"), F.lag("last.term").over(session))
    joined = runs.where(at_edge).withColumn("begins", (~goes_on).cast("int")) \
        .withColumn("search", F.sum("begins").over(session)).groupBy("session_id", "search") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
    columns = ["session_id", "first", "last", "requests"]
    return runs.where(~at_edge).select(*columns).union(joined.select(*columns)).where("last.term <> ''").select(
        "session_id", F.col("last.ts").alias("finished_at"), F.col("last.term").alias("term"),
        F.col("first.ts").alias("started_at"), "requests")
