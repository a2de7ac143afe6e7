"""Bag union of separately parsed batches whose fields and types differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(name)).alias(name)
    return F.col(name).cast("string").alias(name)


def concat_pages(*batches: DataFrame) -> DataFrame:
    """UNION ALL by column name. Missing columns become null; a column whose type differs between batches
    is carried as text in every batch (JSON text for nested values). No de-duplication."""
    if not batches:
        raise ValueError("concat_pages needs at least one batch")
    types: dict[str, set[str]] = {}
    for b in batches:
        for f in b.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {n for n, ts in types.items() if len(ts) > 1}
    aligned = [
        b.select(*[_as_text(b, c) if c in conflicting else F.col(c) for c in b.columns]) for b in batches
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
