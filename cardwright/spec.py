"""Declared schemas and the catalog configuration.

Every reader in the package applies one of these schemas instead of inferring one: inference costs an
extra pass over the data, turns an all-numeric ``multiverseid`` into a number and never produces a field
that is absent from a whole snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The seven curated card fields, in the order the served documents use.
CURATED_FIELDS = ("name", "subtypes", "text", "flavor", "artist", "multiverseid", "imageUrl")

# Card fields kept when a raw card array is unnested, in output order.
CARD_FIELDS = (
    "name", "subtypes", "text", "flavor", "artist", "multiverseid", "imageUrl",
    "cmc", "colors", "colorIdentity",
)

STRING_ARRAY = T.ArrayType(T.StringType(), containsNull=True)

CARD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("subtypes", STRING_ARRAY),
    T.StructField("text", T.StringType()),
    T.StructField("flavor", T.StringType()),
    T.StructField("artist", T.StringType()),
    # Declared as a string so that JSON numbers arrive as their decimal text.
    T.StructField("multiverseid", T.StringType()),
    T.StructField("imageUrl", T.StringType()),
    T.StructField("cmc", T.DoubleType()),
    T.StructField("colors", STRING_ARRAY),
    T.StructField("colorIdentity", STRING_ARRAY),
])

# Only what curation reads; the JSON parser skips every other member of a card.
CURATE_CARD_SCHEMA = T.StructType([f for f in CARD_SCHEMA.fields if f.name in CURATED_FIELDS])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.StringType()),
])

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CURATED_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields[:5]
    + [T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CURATED_FIELDS]
)

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType())] + [T.StructField(c, T.StringType()) for c in CURATED_FIELDS]
)

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("url_template", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("search_param", T.StringType()),
    T.StructField("mode", T.StringType()),
])

TABLE_SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "raw_pages": RAW_LINE_SCHEMA,
    "published_cards": DOCUMENT_SCHEMA,
    "feeds": FEED_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
}

# Snapshot zones are laid out date first, then feed: one day of every feed is one directory prefix.
ZONE_PARTITIONS = ("year", "month", "day", "feed_id")


@dataclass(frozen=True)
class CatalogSpec:
    """What a catalog looks like: the card array, its schema, the curated columns and the search setup."""

    array_field: str = "cards"
    card_schema: T.StructType = CARD_SCHEMA
    curate_schema: T.StructType = CURATE_CARD_SCHEMA
    curated_fields: tuple[str, ...] = CURATED_FIELDS
    joined_arrays: tuple[str, ...] = ("subtypes",)
    separator: str = ", "
    search_columns: tuple[str, ...] = ("name", "text", "artist")
    k: int = 20
    page_keys: tuple[str, ...] = field(default=("feed_id", "year", "month", "day", "page"))

    def page_schema(self, card_schema: T.StructType | None = None) -> T.StructType:
        card = card_schema if card_schema is not None else self.card_schema
        return T.StructType([T.StructField(self.array_field, T.ArrayType(card, containsNull=True))])


DEFAULT_SPEC = CatalogSpec()
