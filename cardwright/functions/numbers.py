"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(n: Column, total: Column, digits: int = 1) -> Column:
    """``n / total * 100`` rounded half to even; null when ``total`` is null or zero."""
    return F.when(total.isNotNull() & (total != 0), F.bround(n / total * 100, digits))
