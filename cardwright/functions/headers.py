"""Response headers: case-insensitive lookup, integer headers and ``Link`` entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One entry of a Link header: '<URL>; rel=VALUE', the value quoted or not, other parameters allowed.
LINK_ENTRY = r'<([^>]*)>[^<]*?;\s*rel\s*=\s*"?([^",;\s]*)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
SURROUNDING_SPACE = r"^\s+|\s+$"


def header_value(headers: Column, name: str) -> Column:
    """Value of the header called ``name`` ignoring case; among several, the exact name first in code-point order."""
    wanted = name.lower()
    matching = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit(wanted))
    return F.try_element_at(matching, F.array_min(F.map_keys(matching)))


def header_int(headers: Column, name: str) -> Column:
    """A header read as a base-10 integer after trimming; null when absent, empty or not an integer."""
    text = F.regexp_replace(header_value(headers, name), SURROUNDING_SPACE, "")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def link_url(headers: Column, rel: str) -> Column:
    """URL of the first Link entry whose rel equals ``rel`` ignoring case, wherever it is in the list."""
    link = header_value(headers, "link")
    urls = F.regexp_extract_all(link, F.lit(LINK_ENTRY), 1)
    rels = F.regexp_extract_all(link, F.lit(LINK_ENTRY), 2)
    entries = F.zip_with(urls, rels, lambda u, r: F.struct(u.alias("url"), r.alias("rel")))
    hits = F.filter(entries, lambda e: F.lower(e["rel"]) == F.lit(rel.lower()))
    return F.get(hits, 0)["url"]
