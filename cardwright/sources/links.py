"""Crawls that start from a catalog's first page and follow its ``next`` links.

Both forms return rows like recorded responses, whose ``page`` is the place in the crawl. A crawl that meets a URL twice
stops there: its last page still names a next one, which the completeness check refuses.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators.crawl import response_facts
from cardwright.sources.paged_api import Fetcher, PageFetchError, next_link
from cardwright.spec import RESPONSE_SCHEMA


def crawl_urls(spark: SparkSession, urls: Sequence[str], run_date: dt.date, path: str, transport: str = "http",
               timeout: float = 30.0, retries: int = 4, backoff: float = 1.0) -> DataFrame:
    """Fetch every catalog from its first-page URL, one task per catalog, and store the responses in the new folder ``path``.

    Catalogs are numbered from 1 in the order given (``feed_id``). Failed requests are retried; a page that still fails is
    stored with its status, or 0 if no answer came, and ends its crawl. Pages leave the task one by one."""
    fetcher = Fetcher(transport, timeout, retries, backoff)

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for feed_id, url in zip(batch.feed_id, batch.url):
                seen = set()
                for page in itertools.count(1):
                    if not url or url in seen:
                        break
                    seen.add(url)
                    try:
                        status, headers, body = fetcher.fetch(url)
                    except PageFetchError as error:
                        status, headers, body = error.status, {}, None
                    except OSError:
                        status, headers, body = 0, {}, None
                    yield pd.DataFrame([(int(feed_id) << 32 | page, feed_id, run_date, page, 1, pd.Timestamp.now(tz="UTC"), url, status, headers, body)],
                                       columns=RESPONSE_SCHEMA.fieldNames())
                    url = next_link(headers)

    starts = spark.createDataFrame([(number, url) for number, url in enumerate(urls, 1)], "feed_id long, url string")
    starts.repartitionByRange(max(1, len(urls)), "feed_id").mapInPandas(fetched, RESPONSE_SCHEMA).write.parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def follow_recorded(responses: DataFrame, starts: DataFrame, run_date: dt.date, path: str) -> DataFrame:
    """The crawls of ``starts`` (feed_id, url) over recorded ``responses`` of one run date, which stand for the web.

    A URL is answered by its first usable response (by attempt, then response_id). Links are followed in doubling strides
    over (feed, URL) pairs, so a crawl of a million pages takes twenty rounds, and no feed is gathered in one task. A URL that
    has no response gives a row without status. Steps are kept in the new folder ``path``."""
    spark = responses.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    answers = response_facts(responses).where("usable").groupBy("feed_id", "url") \
        .agg(F.min_by("next_url", F.struct("attempt", "response_id")).alias("to")).where("to is not null")
    strides = kept(answers, "links")
    crawled = kept(starts.select("feed_id", "url", F.lit(1).alias("page")), "start")
    for round_number in itertools.count():
        stride = 1 << round_number
        further = crawled.join(strides, ["feed_id", "url"]).select("feed_id", F.col("to").alias("url"), (F.col("page") + stride).alias("page"))
        more = kept(crawled.union(further).groupBy("feed_id", "url").agg(F.min("page").alias("page")), f"crawled-{round_number}")
        if more.count() == crawled.count():
            break
        crawled = more
        ahead = strides.select("feed_id", F.col("url").alias("to"), F.col("to").alias("beyond"))
        strides = kept(strides.join(ahead, ["feed_id", "to"]).select("feed_id", "url", F.col("beyond").alias("to")), f"strides-{round_number}")
    found = crawled.join(responses.drop("page", "run_date"), ["feed_id", "url"], "left")
    return found.select(*[F.lit(run_date).alias(name) if name == "run_date" else F.col(name) for name in RESPONSE_SCHEMA.fieldNames()])
