"""Column expressions. All are native Spark expressions, so they stay inside whole-stage code generation."""

from cardwright.functions.arrays import join_array
from cardwright.functions.dates import date_parts, snapshot_date
from cardwright.functions.documents import document_id, to_document
from cardwright.functions.headers import header_int, header_value, link_url
from cardwright.functions.json_pages import card_array, parse_page
from cardwright.functions.numbers import percent
from cardwright.functions.patterns import mode_used, search_pattern, term_problem

__all__ = [
    "card_array", "date_parts", "document_id", "header_int", "header_value", "join_array", "link_url",
    "mode_used", "parse_page", "percent", "search_pattern", "snapshot_date", "term_problem", "to_document",
]
