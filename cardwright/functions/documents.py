"""Served documents: deterministic ids and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwright.spec import CURATED_FIELDS


def document_id(feed_id: Column, date: Column, page: Column, pos: Column) -> Column:
    """'feed-yyyy-MM-dd-page-pos'. Deterministic, so a retried write produces the same ids."""
    return F.concat_ws("-", feed_id.cast("string"), F.date_format(date, "yyyy-MM-dd"),
                       page.cast("string"), pos.cast("string"))


def to_document(fields: tuple[str, ...] = CURATED_FIELDS) -> Column:
    """JSON object of the given columns; null members are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]))
