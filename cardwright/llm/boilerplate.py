"""Drop lines that a large part of a site's pages share, such as menus, notices and standing headings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved

#: A text's sketch has, for each of these numbers, the hash of a word pair that comes closest to it.
MARKS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x369DEA0F31A53F85, 0x6C8E9CF570932BD5)
#: Different sketches a page among a line's pages, as a part of those among all pages of the site.
LEAST_DIFFERENT = 1 / 3


def drop_site_lines(docs: DataFrame, site: str = "source", ratio: float = 0.02, least_pages: int = 5) -> DataFrame:
    """``docs`` (text, ``site`` and any other columns) without site-wide lines, plus line_count and line_drops, which
    replace columns of these names.

    A line goes if more than ``ratio`` of its site's pages, and at least ``least_pages`` of them, have it. Lines are
    compared without surrounding spaces; repeats within a page count once, and blank lines always stay. Pages without
    a site form a site of their own. A null text stays null and has no lines; a text whose lines all go becomes empty.

    Menus and standing headings begin at one to four hundredths of a site's pages; below two, ordinary short sentences
    would go too. Copies of a text count as one page. Lines that only near copies share stay as well: their pages are alike beyond the
    line, so they have few different sketches, while pages with a common menu have about as many as other pages.

    A site's dropped lines number at most its mean lines per page divided by ``ratio``, so they fit one array per
    site, however many pages the site has.
    """
    line_keys = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    pages = docs.select(F.col(site).alias("line_site"), F.xxhash64("text").alias("page"),
                        F.array_distinct(line_keys).alias("lines"), _sketch(F.col("text")).alias("sketch")) \
        .groupBy("line_site", "page").agg(F.any_value("lines").alias("lines"), F.any_value("sketch").alias("sketch"))
    pages = saved(pages, new_folder(docs, "pages"))
    sites = pages.groupBy(F.col("line_site").alias("site")).agg(F.count("*").alias("pages"), _different().alias("site_different"))
    lines = pages.select("line_site", "sketch", F.explode("lines").alias("line")).where("line is not null")
    shared = lines.groupBy("line_site", "line").agg(F.count("*").alias("holders")).where(F.col("holders") >= least_pages) \
        .join(sites, F.col("line_site").eqNullSafe(F.col("site"))).where(F.col("holders") > ratio * F.col("pages"))
    shared = saved(shared.withColumnRenamed("line", "shared_line").drop("line_site"), new_folder(docs, "shared-lines"))
    dropped = lines.join(shared, F.col("line_site").eqNullSafe(F.col("site")) & (F.col("line") == F.col("shared_line"))) \
        .groupBy("line_site", "line", "holders", "pages", "site_different").agg(_different().alias("different")) \
        .where((F.col("different") >= 0.9 * least_pages) &
               (F.col("different") / F.col("holders") > LEAST_DIFFERENT * F.col("site_different") / F.col("pages"))) \
        .groupBy("line_site").agg(F.collect_set("line").alias("line_dropped"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    dropped = saved(dropped, new_folder(docs, "site-lines"))

    text = F.col("row.text")
    lines_of = F.split(text, "\n")
    key = lambda line: F.xxhash64(F.trim(line))
    stays = lambda line: ~F.coalesce(F.array_contains("line_dropped", key(line)), F.lit(False)) | (F.trim(line) == "")
    touched = F.arrays_overlap("line_dropped", F.transform(lines_of, lambda line: F.when(F.trim(line) != "", key(line))))
    kept = F.when(touched, F.filter(lines_of, stays)).otherwise(lines_of)
    # The rows travel as one column, so no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row")).join(dropped, F.col(f"row.`{site}`").eqNullSafe(F.col("line_site")), "left") \
        .withColumn("line_kept", kept) \
        .withColumn("line_count", F.coalesce(F.size(lines_of), F.lit(0))) \
        .withColumn("line_drops", F.coalesce(F.col("line_count") - F.size("line_kept"), F.lit(0))) \
        .withColumn("line_text", F.when(F.col("line_drops") > 0, F.array_join("line_kept", "\n")).otherwise(text))
    columns = [F.col("line_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("line_count", "line_drops")]
    return rows.select(*columns, "line_count", "line_drops")


def _sketch(text: F.Column) -> F.Column:
    """Near copies have most of these values in common, other texts few."""
    words = F.split(text, " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    # As the only element of an array, the pairs are made once for all marks.
    return F.get(F.transform(F.transform(F.array(pairs), _chosen), lambda hashes: F.array(*[_closest(hashes, mark) for mark in MARKS])), F.lit(0))


def _chosen(hashes: F.Column) -> F.Column:
    """An eighth of a longer text's pairs, the same ones in every text."""
    return F.when(F.size(hashes) > 100, F.filter(hashes, lambda value: value.bitwiseAND(F.lit(7)) == 0)).otherwise(hashes)


def _closest(hashes: F.Column, mark: int) -> F.Column:
    return F.array_min(F.transform(hashes, lambda value: value.bitwiseXOR(F.lit(mark))))


def _different() -> F.Column:
    """About how many different texts a group of sketches stands for. A menu can take over some of the values."""
    return F.greatest(*[F.approx_count_distinct(F.get("sketch", F.lit(n))) for n in range(len(MARKS))])
