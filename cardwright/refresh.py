"""Refresh a served collection from the catalogs' own URLs.

    python -m cardwright.refresh --year 2026 --month 12 --day 10 --target hdfs:///catalog URL [URL ...]

The raw day, the curated day, the collection and the report of failed crawls are folders of the target.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cardwright.plans.common import Layout
from cardwright.plans.serving import refresh_from_urls


def main(arguments: list[str] | None = None) -> int:
    """Exit status 0 if every catalog was read whole and the collection was replaced, else 1."""
    parser = argparse.ArgumentParser(prog="cardwright.refresh", description="Refresh the card search from catalog URLs.")
    for part in ("year", "month", "day"):
        parser.add_argument(f"--{part}", type=int, required=True)
    parser.add_argument("--target", required=True, help="folder that holds the zones and the collection")
    parser.add_argument("--transport", default="http", help="http, or files:FOLDER with recorded pages")
    parser.add_argument("urls", nargs="+", metavar="URL", help="first page of each catalog")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("cardwright-refresh").getOrCreate()
    day = dt.date(given.year, given.month, given.day)
    version, failed = refresh_from_urls(spark, given.urls, Layout(given.target), day, given.transport)
    for number, reason in failed:
        print(f"{given.urls[number - 1]}: not used ({reason})")
    print("the collection stays as it was" if version is None else f"published version {version}")
    return int(version is None or bool(failed))


if __name__ == "__main__":
    raise SystemExit(main())
