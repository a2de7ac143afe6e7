"""The stages of a corpus run one after another, on made-up rows whose extra columns have the names of helper columns."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cardwright.llm import boilerplate, mixing, simhash

HELPERS = ("line_dropped", "line_site", "line_kept", "line_text", "line_count", "mix_id", "mix_tag", "mix_copies", "mix_copy", "repeated_id", "row", "col")


def test_extra_columns_never_clash(spark, odd_docs):
    docs = odd_docs.withColumns({name: F.lit(f"kept {name}") for name in HELPERS})
    outputs = (boilerplate.drop_site_lines(docs), mixing.mix_sources(docs, share=1.0), simhash.drop_near_duplicates(docs))
    for out in outputs:
        assert set(out.columns) - {"line_drops"} == set(docs.columns) and len(set(out.columns)) == len(out.columns)
        row = out.first().asDict()
        assert all(row[name] == f"kept {name}" for name in HELPERS if name != "line_count")


def test_all_stages(spark, scratch):
    pick = random.Random(2)
    line = lambda n: " ".join(f"word{pick.randrange(3000)}" for _ in range(n))
    item = line(40)
    texts = ["\n".join(["Home News Contact", *(line(15) + "." for _ in range(6))]) for _ in range(300)]
    texts += [texts[0]] * 5 + [line(30) + " " + item + " " + line(30), "!!! ### $$$ " * 30, None, ""]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300)) for i in range(len(texts))] + [(1000, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert len(seen["quality classifier"]) >= 290
    assert all("Home News" not in (text or "") for text in seen["line dedup"].values())
    assert sum(i == 0 or i in range(300, 305) for i in seen["SimHash near-dedup"]) <= 1
    assert 305 not in seen["benchmark decontamination"] and len(seen["benchmark decontamination"]) >= 280
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
