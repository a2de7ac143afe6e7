"""From raw page lines to card rows: parse, unnest, expand, fill, join arrays, project.

All steps are narrow (no shuffle); curation of a whole zone is one scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.functions.arrays import join_array
from cardwright.functions.json_pages import card_array
from cardwright.spec import DEFAULT_SPEC, CatalogSpec

CARD = "_card"


def page_report(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, keys: tuple[str, ...] | None = None) -> DataFrame:
    """One row per line: ``parsed`` when the body is a JSON object whose card member is an array, and
    ``n_cards`` (null elements included) when parsed."""
    keys = keys if keys is not None else spec.page_keys
    cards = lines.select(*keys, card_array(F.col("body"), spec.curate_schema, spec).alias(CARD))
    parsed = F.col(CARD).isNotNull()
    return cards.select(*keys, parsed.alias("parsed"), F.when(parsed, F.size(CARD)).cast("int").alias("n_cards"))


def unnest(lines: DataFrame, card_schema: T.StructType | None = None, spec: CatalogSpec = DEFAULT_SPEC,
           keys: tuple[str, ...] | None = None) -> DataFrame:
    """One row per element of each parsed card array, null elements included, with its 0-based ``pos``.

    Null or empty arrays and unparsed lines give no rows (``posexplode``, not the outer form).
    The card struct stays in one column, ``_card``; :func:`expand` promotes its fields.
    """
    keys = keys if keys is not None else spec.page_keys
    cards = card_array(F.col("body"), card_schema, spec)
    return lines.select(*keys, F.posexplode(cards).alias("pos", CARD)).withColumn("pos", F.col("pos").cast("int"))


def expand(df: DataFrame, struct_col: str = CARD, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Promote the fields of a struct column to top-level columns, one level deep."""
    names = fields if fields is not None else tuple(df.schema[struct_col].dataType.fieldNames())
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, *[F.col(struct_col)[n].alias(n) for n in names])


def fill_strings(df: DataFrame, value: str = "") -> DataFrame:
    """Replace null top-level string columns with ``value``; numbers, arrays and structs stay as they are."""
    return df.fillna(value)


def join_arrays(df: DataFrame, columns: tuple[str, ...], separator: str = ", ") -> DataFrame:
    """Replace each array column in place with its non-null elements joined by ``separator``."""
    return df.withColumns({c: join_array(F.col(c), separator) for c in columns})


def keep(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep the given columns, in that order."""
    return df.select(*columns)


def card_rows(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed card rows under the full declared card schema, raw values and nulls kept."""
    return expand(unnest(lines, spec.card_schema, spec), CARD, tuple(spec.card_schema.fieldNames()))


def curated_values(spec: CatalogSpec = DEFAULT_SPEC, card: Column | None = None) -> list[Column]:
    """The curated fields of a card struct: non-null strings, arrays joined."""
    card = card if card is not None else F.col(CARD)
    out = []
    for name in spec.curated_fields:
        value = card[name]
        if name in spec.joined_arrays:
            out.append(join_array(value, spec.separator).alias(name))
        else:
            out.append(F.coalesce(value, F.lit("")).alias(name))
    return out


def curate(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, keys: tuple[str, ...] | None = None) -> DataFrame:
    """Raw page lines to curated cards: one row per card element, the curated fields never null.

    Parses with the narrow curation schema, so the JSON reader skips every other card member.
    """
    keys = keys if keys is not None else spec.page_keys
    exploded = unnest(lines, spec.curate_schema, spec, keys)
    return exploded.select(*keys, "pos", *curated_values(spec))
