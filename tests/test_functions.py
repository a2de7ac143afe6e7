import datetime as dt

from pyspark.sql import functions as F

from cardwright.functions import date_parts, header_int, join_array, link_url, percent
from cardwright.functions.dates import literal_parts, snapshot_date


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_header_int_ignores_case_and_space(spark):
    data = [({"Total-Count": "250"},), ({"total-count": " 423"},), ({"COUNT": "1.5"},), ({},), ({"count": ""},),
            ({"Count": "7", "count": "8"},)]
    got = _one(spark, header_int(F.col("h"), "total-count"), data, "h map<string,string>")
    assert got[:2] == [250, 423] and got[2:] == [None] * 4
    counts = _one(spark, header_int(F.col("h"), "count"), data, "h map<string,string>")
    assert counts == [None, None, None, None, None, 7]


def test_link_url_finds_next_anywhere(spark):
    data = [({"link": '<u/5>; rel="last", <u/2>; rel="next"'},), ({"Link": "<u/3>; rel=next, <u/5>; rel=\"last\""},),
            ({"link": '<u/5>; rel="last"'},), ({},)]
    nxt = _one(spark, link_url(F.col("h"), "next"), data, "h map<string,string>")
    last = _one(spark, link_url(F.col("h"), "last"), data, "h map<string,string>")
    assert nxt == ["u/2", "u/3", None, None]
    assert last == ["u/5", "u/5", "u/5", None]


def test_date_parts_are_zero_padded_strings(spark):
    df = spark.createDataFrame([(dt.date(2021, 4, 3),)], "d date")
    y, m, d = date_parts(F.col("d"))
    assert tuple(df.select(y, m, d).first()) == ("2021", "04", "03")
    assert literal_parts("2021-04-03") == ("2021", "04", "03")
    assert df.select(snapshot_date(F.lit("2021"), F.lit("04"), F.lit("03"))).first()[0] == dt.date(2021, 4, 3)


def test_percent_rounds_half_to_even(spark):
    data = [(100, 250), (200, 250), (250, 250), (25, 400), (1, 0), (1, None)]
    got = _one(spark, percent(F.col("n"), F.col("t")), data, "n bigint, t bigint")
    assert got == [40.0, 80.0, 100.0, 6.2, None, None]


def test_join_array(spark):
    data = [(["Dragon", "Spirit"],), (["Rat", None],), ([],), (None,), ([None],), (["", " a "],)]
    got = _one(spark, join_array(F.col("a")), data, "a array<string>")
    assert got == ["Dragon, Spirit", "Rat", "", "", "", ",  a "]
