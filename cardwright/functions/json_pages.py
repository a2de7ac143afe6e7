"""Parse a page body into its card array under a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.spec import DEFAULT_SPEC, CatalogSpec


def parse_page(body: Column, card_schema: T.StructType | None = None, spec: CatalogSpec = DEFAULT_SPEC) -> Column:
    """``from_json`` of a page body. Malformed or cut-off text, a non-object and a member that is not an
    array all give a null card array; a JSON number read into a string field gives its decimal text."""
    return F.from_json(body, spec.page_schema(card_schema))


def card_array(body: Column, card_schema: T.StructType | None = None, spec: CatalogSpec = DEFAULT_SPEC) -> Column:
    """The page's card array, or null when the body is not valid JSON or does not hold one.

    An element that is not an object is a null card; the page's other cards stay. Only pages with such elements
    are parsed element by element. Give the array a column of its own and derive other columns in a later ``select``:
    Spark then parses each body once, however often the array is used."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    schema = spec.page_schema(card_schema)
    element = schema[spec.array_field].dataType.elementType
    # As the only element of an array, a body with text behind its end is malformed, or has company.
    alone = F.concat(F.lit("["), body, F.lit("]"))
    only = lambda pages: F.get(F.transform(F.array(pages), lambda p: F.when(F.size(p) == 1, F.get(p, 0)[spec.array_field])), 0)
    texts = only(F.from_json(alone, T.ArrayType(T.StructType([T.StructField(spec.array_field, T.ArrayType(T.StringType()))])), strict))
    one_by_one = F.transform(texts, lambda text: F.when(text.startswith("{"), F.from_json(text, element, strict)))
    whole = F.trim(F.translate(body, "\n\r\t", "   "))
    return F.when(whole.startswith("{") & whole.endswith("}"),
                  F.coalesce(only(F.from_json(alone, T.ArrayType(schema), strict)), one_by_one))
