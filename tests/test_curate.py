from pyspark.sql import functions as F

from cardwright.operators import cards as C
from cardwright.operators.reports import field_census, zone_quality
from cardwright.operators.union import concat_pages
from fixtures import CURATED, raw_lines


def test_curate_matches_expected_rows(spark):
    out = C.curate(raw_lines(spark)).orderBy("page", "pos").collect()
    assert [tuple(r)[4:] for r in out] == [(p, q, *rest) for (p, q, *rest) in CURATED]


def test_curated_values_are_never_null(spark):
    out = C.curate(raw_lines(spark))
    assert out.where(" OR ".join(f"{c} IS NULL" for c in out.columns)).count() == 0


def test_page_report(spark):
    rows = {r["page"]: (r["parsed"], r["n_cards"]) for r in C.page_report(raw_lines(spark)).collect()}
    assert rows == {1: (True, 3), 2: (True, 3), 3: (True, 0), 4: (False, None)}


def test_cut_off_and_non_object_bodies_do_not_parse(spark):
    # Made-up broken bodies: cut off mid-JSON, HTML, empty, a JSON array, cards not an array, null cards.
    bodies = ['{"cards":[{"name":"a"},{"name":"b"', "<html></html>", "", '[{"cards":[]}]', '{"cards":"x"}',
              '{"cards":null}']
    rows = C.page_report(raw_lines(spark, bodies=bodies)).collect()
    assert all(not r["parsed"] and r["n_cards"] is None for r in rows)
    assert C.curate(raw_lines(spark, bodies=bodies)).count() == 0


def test_unnest_keeps_raw_values_and_null_elements(spark):
    rows = C.card_rows(raw_lines(spark)).orderBy("page", "pos").collect()
    assert len(rows) == 6
    assert rows[0]["subtypes"] == ["Dragon", "Spirit"] and rows[0]["cmc"] == 4.0
    assert rows[2]["multiverseid"] == "103" and rows[2]["subtypes"] == []
    assert rows[3]["subtypes"] == ["Rat", None]
    assert all(rows[5][c] is None for c in ("name", "subtypes", "text", "cmc"))


def test_fill_strings_leaves_numbers_and_arrays(spark):
    rows = C.fill_strings(C.card_rows(raw_lines(spark))).orderBy("page", "pos").collect()
    assert rows[1]["flavor"] == "" and rows[1]["cmc"] is None and rows[1]["subtypes"] is None


def test_rows_equal_sum_of_array_lengths(spark):
    lines = raw_lines(spark)
    total = C.page_report(lines).agg(F.sum("n_cards")).first()[0]
    assert C.curate(lines).count() == total


def test_zone_quality_counts_repeats(spark):
    lines = raw_lines(spark)
    doubled = lines.unionByName(lines.where("page = 1"))
    row = zone_quality(doubled).first()
    assert (row["lines"], row["parsed_lines"], row["bad_lines"], row["empty_pages"]) == (5, 4, 1, 1)
    assert (row["cards"], row["null_cards"], row["repeated_lines"], row["pages"]) == (9, 1, 1, 4)


def test_field_census(spark):
    rows = {r["field"]: (r["json_types"], r["cards_with_field"], r["null_values"])
            for r in field_census(raw_lines(spark)).collect()}
    assert rows["multiverseid"] == ("number,string", 2, 0)
    assert rows["text"] == ("string", 3, 1)
    assert rows["subtypes"] == ("array", 4, 0)
    assert rows["cmc"] == ("number", 1, 0)


def test_concat_pages_aligns_fields_and_types(spark):
    a = spark.createDataFrame([("x", 1)], "name string, multiverseid bigint")
    b = spark.createDataFrame([("y", "2", 3.0)], "name string, multiverseid string, cmc double")
    out = concat_pages(a, b)
    assert dict(out.dtypes)["multiverseid"] == "string"
    assert sorted(map(tuple, out.collect())) == [("x", "1", None), ("y", "2", 3.0)]
