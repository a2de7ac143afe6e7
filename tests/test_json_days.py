import os

from cardwright.operators.cards import curate
from cardwright.sources.json_days import read_json_days, write_json_day
from cardwright.spec import CURATED_FIELDS
from fixtures import raw_lines


def _rows(spark, zone):
    return sorted(map(tuple, read_json_days(spark, zone).collect()))


def test_days_are_plain_folders_replaced_one_by_one(spark, scratch):
    zone = f"{scratch}/json"
    assert _rows(spark, zone) == []
    odd = spark.createDataFrame([(" 0103 ", "a\nb\r c", "", "\\\"", "Æ", "1e5", "\t")], list(CURATED_FIELDS))
    cards = curate(raw_lines(spark)).select(*CURATED_FIELDS)
    write_json_day(cards, zone, "2026-11-29")
    write_json_day(odd.union(odd), zone, "2026-11-30")
    first_day = [("2026/11/29", *row) for row in map(tuple, cards.collect())]
    assert _rows(spark, zone) == sorted(first_day + [("2026/11/30", *odd.first())] * 2)
    assert os.path.isdir(f"{zone}/2026/11/30")
    write_json_day(odd.limit(0), zone, "2026-11-30")
    assert _rows(spark, zone) == sorted(first_day)
