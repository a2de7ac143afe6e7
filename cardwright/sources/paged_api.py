"""A paged JSON API as a Spark data source (Python Data Source API).

The driver fetches the first page once to read ``total-count`` and plans page ranges; executors fetch
their ranges in parallel. A feed with a URL template (``{page}``) is split into ranges of
``pages_per_partition`` pages, capped at ``max_partitions`` to respect rate limits; a feed that only offers
``next`` links is read by one task that follows them. Each request has a timeout and is retried on
429 and 5xx with back-off; a page that still fails makes the read fail. The last planned page's ``next`` links
are followed to their end, so a catalog that grows, or has smaller pages than expected, is still read whole.
Without a ``total-count`` the pages can't be planned, and one task follows the links from the first page.

Rows: ``page int, url string, status int, headers map<string,string>, body string``.

``transport`` selects how pages are fetched: ``http`` (default) or ``files:<folder>``, which serves
recorded responses stored as ``<sha1 of url>.json`` objects with ``status``, ``headers`` and ``body``.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page int, url string, status int, headers map<string,string>, body string"
RETRY_STATUSES = {429, 500, 502, 503, 504}
_LINK = re.compile(r'<([^>]*)>[^<]*?;\s*rel\s*=\s*"?([^",;\s]*)')


class PageFetchError(RuntimeError):
    """A page that could not be fetched with a 2xx status after all retries, or links that lead back to a page."""

    def __init__(self, message: str, status: int = 0):
        super().__init__(message)
        self.status = status


def header(headers: dict, name: str) -> str | None:
    """Header value ignoring case; among several, the exact name first in code-point order."""
    names = sorted(k for k in headers if k.lower() == name.lower())
    return headers[names[0]] if names else None


def next_link(headers: dict) -> str | None:
    for url, rel in _LINK.findall(header(headers, "link") or ""):
        if rel.lower() == "next":
            return url
    return None


def recorded_name(url: str) -> str:
    return hashlib.sha1(url.encode("utf-8")).hexdigest() + ".json"


@dataclass
class Fetcher:
    transport: str = "http"
    timeout: float = 30.0
    retries: int = 4
    backoff: float = 1.0

    def once(self, url: str) -> tuple[int, dict, str]:
        if self.transport.startswith("files:"):
            folder = self.transport[len("files:"):]
            with open(f"{folder}/{recorded_name(url)}", encoding="utf-8") as f:
                rec = json.load(f)
            if isinstance(rec, list):
                # A list of responses is served one per attempt; the last repeats.
                rec = rec[min(self._attempt, len(rec) - 1)]
            return int(rec["status"]), dict(rec.get("headers") or {}), rec.get("body") or ""
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, dict(e.headers.items()), e.read().decode("utf-8", "replace")

    def fetch(self, url: str) -> tuple[int, dict, str]:
        """Fetch with retries on 429/5xx; raise :class:`PageFetchError` if no 2xx response comes."""
        status, headers, body = 0, {}, ""
        for attempt in range(self.retries + 1):
            self._attempt = attempt
            status, headers, body = self.once(url)
            if 200 <= status < 300:
                return status, headers, body
            if status not in RETRY_STATUSES:
                break
            if attempt < self.retries and not self.transport.startswith("files:"):
                time.sleep(self.backoff * 2 ** attempt)
        raise PageFetchError(f"{url} returned {status} after {attempt + 1} attempts", status)

    _attempt: int = 0


class PageRange(InputPartition):
    """Pages ``first`` to ``last``; with ``follow_links`` also all pages that the last one leads to."""

    def __init__(self, first: int, last: int, follow_links: bool = False):
        self.first, self.last, self.follow_links = first, last, follow_links


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.template = options.get("url_template")
        self.page_size = int(options.get("page_size", "100"))
        self.pages_per_partition = int(options.get("pages_per_partition", "10"))
        self.max_partitions = int(options.get("max_partitions", "64"))
        self.fetcher = Fetcher(options.get("transport", "http"), float(options.get("timeout", "30")),
                               int(options.get("retries", "4")), float(options.get("backoff", "1")))

    def _page_url(self, page: int) -> str:
        return self.url if page == 1 or not self.template else self.template.replace("{page}", str(page))

    def partitions(self):
        if not self.template:
            return [PageRange(1, 1, follow_links=True)]
        _, headers, _ = self.fetcher.fetch(self.url)
        total = (header(headers, "total-count") or "").strip()
        if not total:
            return [PageRange(1, 1, follow_links=True)]
        on_page = (header(headers, "count") or "").strip()
        n_pages = max(1, math.ceil(int(total) / (int(on_page or 0) or self.page_size)))
        per = max(self.pages_per_partition, math.ceil(n_pages / self.max_partitions))
        return [PageRange(p, min(p + per - 1, n_pages), follow_links=p + per > n_pages)
                for p in range(1, n_pages + 1, per)]

    def read(self, partition: PageRange):
        url, page, seen = self._page_url(partition.first), partition.first, set()
        while url:
            if url in seen:
                raise PageFetchError(f"the pages' links lead back to {url}")
            seen.add(url)
            status, headers, body = self.fetcher.fetch(url)
            yield (page, url, status, headers, body)
            page += 1
            if page <= partition.last:
                url = self._page_url(page)
            else:
                url = next_link(headers) if partition.follow_links else None


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", first_page_url).option("url_template", ...).load()``"""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiDataSource)
