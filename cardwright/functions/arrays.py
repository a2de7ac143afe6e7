"""Array to string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_array(values: Column, separator: str = ", ") -> Column:
    """Non-null elements joined in order; '' for a null or empty array. Never null."""
    return F.coalesce(F.array_join(values, separator), F.lit(""))
