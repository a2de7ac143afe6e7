"""The served collection: full-refresh publishing with an atomic switch.

Each publish writes a complete new version folder ``version=NNNNNNNNNN``. Spark's job commit writes
``_SUCCESS`` only after every file is in place, and readers take the highest version that has it, so
readers see the old collection or the new one, never a mix. A failed or interrupted publish leaves an
uncommitted folder that readers ignore. Versions are never rewritten, so a retried publish of the same
snapshot yields the same documents (ids are deterministic) and adds none twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cardwright.sources import storage
from cardwright.spec import DOCUMENT_SCHEMA

_VERSION = re.compile(r"^version=(\d+)$")


class EmptySnapshotError(RuntimeError):
    """Publishing an empty snapshot would empty the served collection; it is refused."""


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(m.group(1)) for n in storage.list_dirs(spark, target) if (m := _VERSION.match(n)))


def _version_path(target: str, v: int) -> str:
    return f"{target.rstrip('/')}/version={v:010d}"


def current_version(spark: SparkSession, target: str) -> int | None:
    """Highest committed version, or None for a collection never published."""
    for v in reversed(_versions(spark, target)):
        if storage.exists(spark, f"{_version_path(target, v)}/_SUCCESS"):
            return v
    return None


def publish(docs: DataFrame, target: str, allow_empty: bool = False) -> int:
    """Replace the served collection with ``docs``; returns the new version number.

    An empty snapshot is refused (the previous collection stays) unless ``allow_empty``.
    """
    spark = docs.sparkSession
    if not allow_empty and docs.isEmpty():
        raise EmptySnapshotError(f"refusing to publish an empty snapshot to {target}")
    existing = _versions(spark, target)
    v = (existing[-1] + 1) if existing else 1
    docs.write.mode("errorifexists").parquet(_version_path(target, v))
    return v


def read_published(spark: SparkSession, target: str, schema=DOCUMENT_SCHEMA) -> DataFrame:
    """The current collection with all its fields; empty if nothing was ever published."""
    v = current_version(spark, target)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(target, v))
