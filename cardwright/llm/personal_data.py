"""Find personal data: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the base spans, which always count. Wide generators propose everything that looks similar, such
as spelled-out addresses or numbers without a country code. Gradient-boosted trees learn to tell personal data written
in another way from look-alikes: each base span, rewritten in its place, is an example of the first, each other number
one of the second. Spelled-out addresses are no examples, since nothing tells which of them are real. A candidate is added if its score passes its kind's threshold, which is set on examples
that the trees have not seen.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Wide patterns, each with the kind that it proposes.
WIDE = (
    ("email", re.compile(r"(?<![\w.-])[\w.-]{1,64}\s?(?:@|[(\[]\s?at\s?[)\]])\s?[\w-]{1,63}(?:\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[\w-]{2,63}){1,4}")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])|(?<![0-9.])[0-9]{1,4}(?:[.,][0-9]{1,4}){3}(?![0-9.])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])(?:\+|00)?[0-9(][ ().0-9/-]{5,20}[0-9](?![0-9])")),
)
NEARBY_WORDS = re.compile(r"\b(?:call|phone|tel|mobile|fax|e?-?mail|contact|write|card|visa|pay\w*|account|ip|host|address|server)\b", re.I)
NEARBY = 40

SPAN = "struct<kind:int,start:int,end:int,base:boolean,example:int,features:array<double>>"
LEAST_PRECISION = 0.95
SCORE_DIGITS = 4


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text).

    Both are arrays of (kind, start, end), in code points with the end exclusive, in the order of KINDS and then of
    start. ``spans`` holds the base spans and those that the trees add; added ones overlap no base span. The trees
    learn from the examples of all documents. If these show only one outcome, nothing is added. A null text has no spans.
    """
    found = saved(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_candidates, f"doc_id long, found array<{SPAN}>")
                  .withColumn("row", F.monotonically_increasing_id()), new_folder(docs, "spans"))
    plain = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s.kind, s.start, s.end)))
    base = plain(F.filter("found", lambda s: s.base))
    added = _accepted(found.select("row", F.explode("found").alias("span")).select("row", "span.*"))
    if added is None:
        return found.select("doc_id", base.alias("base"), base.alias("spans"))
    return found.join(added, "row", "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.concat(base, F.coalesce("added", F.array().cast(
            "array<struct<kind:int,start:int,end:int>>")))).alias("spans"))


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def _accepted(candidates: DataFrame) -> DataFrame | None:
    """(row, added) with the candidates that pass their kind's threshold, or None if there is nothing to learn."""
    examples = candidates.where("example is not null") \
        .select("kind", F.col("example").alias("label"), array_to_vector("features").alias("features"),
                (F.pmod(F.xxhash64(F.lit(1), "row"), F.lit(4)) == 0).alias("unseen"))
    examples = saved(examples, new_folder(candidates, "examples"))
    if examples.where("not unseen").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=3, seed=1).fit(examples.where("not unseen"))

    def score(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], SCORE_DIGITS))

    # Rounded scores are few, however many examples share them.
    seen = score(examples.where("unseen")).groupBy("kind", "score", "label").count().collect()
    limits = thresholds([(r.kind, r.score, r.label) for r in seen], [r["count"] for r in seen])
    least = F.get(F.array(*[F.lit(limit) for limit in limits]), "kind")
    return score(candidates.where("not base").withColumn("features", array_to_vector("features"))) \
        .where(F.col("score") >= least).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))


def thresholds(seen: list[tuple[int, float, int]], counts: list[int] | None = None) -> list[float]:
    """Per kind the lowest score from which on at least LEAST_PRECISION of the candidates are right (above 1: none).

    ``seen`` holds (kind, score, 1 if right else 0); ``counts`` says how many candidates each entry stands for, else one.
    """
    limits = []
    for kind in range(len(KINDS)):
        right, number, limit = 0, 0, 2.0
        ranked = sorted(((score, label, count) for (k, score, label), count in zip(seen, counts or [1] * len(seen)) if k == kind),
                        reverse=True)
        for place, (score, label, count) in enumerate(ranked, 1):
            right, number = right + label * count, number + count
            last_of_score = place == len(ranked) or ranked[place][0] < score
            if last_of_score and right >= LEAST_PRECISION * number:
                limit = score
        limits.append(limit)
    return limits


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("example", pa.int32()),
                               ("features", pa.list_(pa.float64()))]))
    for batch in batches:
        spans = [candidates(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "found"])


def candidates(text: str) -> list[dict]:
    """Base spans, and wide ones that overlap no base span, each with its features."""
    spans = [(kind, start, end, True) for kind, start, end in base_spans(text)]
    taken = sorted((start, end) for _, start, end, _ in spans)
    starts, reached = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    if "@" in text or any(c in text for c in "0123456789"):
        for name, pattern in WIDE:
            if name == "email" and not ("@" in text or "at)" in text or "at]" in text):
                continue
            for m in pattern.finditer(text):
                if reached[bisect_left(starts, m.end())] <= m.start():
                    spans.append((KINDS.index(name), m.start(), m.end(), False))
    return [{"kind": k, "start": a, "end": b, "base": base,
             "example": 1 if base else None if KINDS[k] == "email" else 0, "features": _features(
        k, rewritten(k, text[a:b]) if base else text[a:b], text[max(0, a - NEARBY): a], text[b: b + NEARBY])} for k, a, b, base in spans]


def rewritten(kind: int, span: str) -> str:
    """A base span in a form that the strict patterns don't find."""
    if KINDS[kind] == "email":
        return span.replace("@", " (at) ").replace(".", " (dot) ")
    if KINDS[kind] == "ip":
        return span.replace(".", ",")
    if KINDS[kind] == "card":
        return ".".join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", span)))
    return "00" + span[1:]


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Leftmost matches of the strict patterns, without overlap within a kind; a match that fails its check is dropped."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            yield 0, start, m.end()
            free = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            yield 1, *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield 2, *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
                yield 3, *m.span()


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _features(kind: int, span: str, before: str, after: str) -> list[float]:
    """How a span looks and what stands around it; none of the base patterns' own checks is among them."""
    digits = sum(c.isdigit() for c in span)
    marks = sum(not c.isalnum() for c in span)
    return [float(x) for x in (
        kind, len(span), digits, marks, span.count("."), span.count(" "), span.count("-"), span[0] == "+", "@" in span,
        "(" in span, max(map(len, re.findall(r"\d+", span)), default=0), before[-1:].isspace() or not before,
        after[:1].isspace() or not after, before[-1:].isalnum(), after[:1].isalnum(),
        len(NEARBY_WORDS.findall(before)), len(NEARBY_WORDS.findall(after)), sum(c.isdigit() for c in before + after))]
