"""Steps that are computed once and read several times, kept as files in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwright.sources import storage


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder ``path`` and read back: its lineage is cut and no executor holds the only copy."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(df: DataFrame, name: str) -> str:
    return storage.new_workspace(df.sparkSession, name)
