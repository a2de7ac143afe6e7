"""Recorded API responses to crawls: header facts, the accepted response per page, completeness, plans.

A crawl is one (feed_id, run_date). Only page metadata is aggregated per crawl, with partial aggregation,
so a crawl that holds a large share of all pages is never gathered into one task; page bodies are carried
only through the per-page pick, whose groups hold the few attempts of one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions.dates import date_parts
from cardwright.functions.headers import header_int, link_url
from cardwright.functions.json_pages import card_array
from cardwright.functions.numbers import percent
from cardwright.spec import DEFAULT_SPEC, CatalogSpec

CRAWL = ("feed_id", "run_date")
PAGE = ("feed_id", "run_date", "page")


def header_counts(responses: DataFrame) -> DataFrame:
    """``count`` and ``total-count`` headers of every response as integers."""
    return responses.select(
        "response_id",
        header_int(F.col("headers"), "count").alias("count"),
        header_int(F.col("headers"), "total-count").alias("total_count"),
    )


def next_links(responses: DataFrame) -> DataFrame:
    """``next`` and ``last`` URLs of every response's Link header."""
    return responses.select(
        "response_id",
        link_url(F.col("headers"), "next").alias("next_url"),
        link_url(F.col("headers"), "last").alias("last_url"),
    )


def response_facts(responses: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Each response with its status class, parsed card count and header facts."""
    cards = F.col("_cards")
    ok_status = F.col("status").between(200, 299)
    return responses.select("*", card_array(F.col("body"), spec.curate_schema, spec).alias("_cards")).select(
        *responses.columns,
        F.coalesce(ok_status, F.lit(False)).alias("ok_status"),
        F.size(cards).alias("_size"),
        cards.isNotNull().alias("_parsed"),
        header_int(F.col("headers"), "count").alias("count"),
        header_int(F.col("headers"), "total-count").alias("total_count"),
        link_url(F.col("headers"), "next").alias("next_url"),
        link_url(F.col("headers"), "last").alias("last_url"),
    ).select(
        "*",
        (F.col("ok_status") & F.col("_parsed")).alias("usable"),
        F.when(F.col("_parsed"), F.col("_size")).cast("int").alias("n_cards"),
    ).drop("_size", "_parsed")


def rank_responses(facts: DataFrame) -> DataFrame:
    """Mark the accepted response of each page: the usable one with the smallest attempt, then response_id."""
    w = Window.partitionBy(*PAGE).orderBy(F.col("usable").desc(), "attempt", "response_id")
    return facts.withColumn("accepted", F.col("usable") & (F.row_number().over(w) == 1))


def accepted_responses(ranked: DataFrame) -> DataFrame:
    """The one response per page the ingest uses; pages with no usable response give no row."""
    return ranked.where("accepted")


def quarantined_responses(ranked: DataFrame) -> DataFrame:
    """Every response the ingest sets aside, with why: http_status, bad_body or duplicate."""
    reason = (F.when(~F.col("ok_status"), F.lit("http_status"))
              .when(F.col("n_cards").isNull(), F.lit("bad_body"))
              .otherwise(F.lit("duplicate")))
    return ranked.where(~F.col("accepted")).select(
        "response_id", "feed_id", "run_date", "page", "status", reason.alias("reason"))


def crawl_status(facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Whether each crawl fetched the whole catalog, and the first failing check when it did not.

    Checks in order: missing_page (pages 1..P all accepted, P the highest page recorded), count_mismatch
    (each page's count header equals its card count), link_mismatch (a next link on every page but the
    last), total_mismatch (counts sum to the total reported by the last page).
    """
    recorded = facts.groupBy(*CRAWL).agg(
        F.max("page").alias("last_page"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
    )
    pages = accepted.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("page") >= 1).alias("pages_from_one"),
        F.sum("n_cards").alias("cards"),
        F.max_by("total_count", "page").alias("total"),
        F.sum("count").alias("counted"),
        F.bool_and(F.coalesce(F.col("count") == F.col("n_cards"), F.lit(False))).alias("counts_ok"),
        F.count_if(F.col("next_url").isNull()).alias("pages_without_next"),
        F.max_by(F.col("next_url").isNull(), "page").alias("last_without_next"),
    )
    s = recorded.join(pages, list(CRAWL), "left")
    missing = F.coalesce(F.col("pages_from_one"), F.lit(0)) != F.col("last_page")
    counts = ~F.coalesce(F.col("counts_ok"), F.lit(False))
    links = ~((F.col("pages_without_next") == 1) & F.coalesce(F.col("last_without_next"), F.lit(False)))
    totals = ~F.coalesce(F.col("counted") == F.col("total"), F.lit(False))
    reason = (F.when(missing, F.lit("missing_page")).when(counts, F.lit("count_mismatch"))
              .when(links, F.lit("link_mismatch")).when(totals, F.lit("total_mismatch")))
    return s.select(
        *CRAWL,
        F.when(reason.isNull(), F.lit("complete")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("int").alias("pages"),
        F.col("cards").cast("bigint").alias("cards"),
        F.col("total").cast("bigint").alias("total"),
        "attempts",
    )


def catalog_sizes(status: DataFrame) -> DataFrame:
    """Each complete crawl's catalog total beside that of the feed's previous complete crawl, and whether it shrank."""
    earlier = Window.partitionBy("feed_id").orderBy("run_date")
    return status.where("status = 'complete'").select(
        *CRAWL, "total", F.lag("run_date").over(earlier).alias("previous_date"),
        F.lag("total").over(earlier).alias("previous_total")).select(
        "*", (F.col("total") - F.col("previous_total")).alias("change"),
        F.coalesce(F.col("total") < F.col("previous_total"), F.lit(False)).alias("shrunk"))


def snapshot_lines(accepted: DataFrame, status: DataFrame) -> DataFrame:
    """Raw snapshot lines of complete crawls: one line per accepted page, body unchanged."""
    complete = status.where(F.col("status") == "complete").select(*CRAWL)
    year, month, day = date_parts(F.col("run_date"))
    return accepted.join(complete, list(CRAWL), "left_semi").select(
        "feed_id", year.alias("year"), month.alias("month"), day.alias("day"), "page", "body")


def page_plan(accepted: DataFrame, feeds: DataFrame) -> DataFrame:
    """Page URLs to fetch in parallel: pages 1..ceil(total / page_size) of every crawl whose first page
    reports a total and whose feed offers a URL template."""
    first = accepted.where((F.col("page") == 1) & F.col("total_count").isNotNull()).select(
        *CRAWL, "total_count")
    templated = feeds.where(F.col("url_template").isNotNull() & (F.col("page_size") > 0)).select(
        "feed_id", "url_template", "page_size")
    n_pages = F.floor((F.col("total_count") + F.col("page_size") - 1) / F.col("page_size"))
    planned = first.join(templated, "feed_id").where(n_pages >= 1).select(
        *CRAWL, "url_template", F.explode(F.sequence(F.lit(1), n_pages.cast("int"))).alias("page"))
    return planned.select(
        *CRAWL, "page",
        F.replace(F.col("url_template"), F.lit("{page}"), F.col("page").cast("string")).alias("url"))


def ingest_progress(accepted: DataFrame) -> DataFrame:
    """Cards fetched so far against the page's reported total, for every accepted page of every crawl."""
    w = (Window.partitionBy(*CRAWL).orderBy("page")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fetched = F.sum(F.coalesce(F.col("count"), F.lit(0))).over(w)
    return accepted.select(*CRAWL, "page", fetched.cast("bigint").alias("fetched"),
                           F.col("total_count").alias("total")).select(
        "*", percent(F.col("fetched"), F.col("total")).alias("pct"))
