"""Snapshot dates: zero-padded path parts and back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Zero-padded ``yyyy``, ``MM`` and ``dd`` strings of a date; they stay strings ('04', never 4)."""
    return (F.date_format(date, "yyyy"), F.date_format(date, "MM"), F.date_format(date, "dd"))


def snapshot_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by three path parts."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def literal_parts(date: str | dt.date) -> tuple[str, str, str]:
    """Path parts of a date given on the command line or as a ``datetime.date``."""
    d = date if isinstance(date, dt.date) else dt.date.fromisoformat(str(date))
    return (f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}")
