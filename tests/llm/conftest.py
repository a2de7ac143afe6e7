import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests: null, empty, blank, one word, one word repeated, ties and a long text.
ODD_TEXTS = (None, "", " \n\t ", "word", "same " * 300, "same " * 300, "é ß — 漢字", " ".join(f"w{i}" for i in range(30_000)))


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, a repeated row, a row without id, and columns that operators may use themselves."""
    rows = [(i, text, "en", None if i % 3 == 0 else f"s{i % 3}", len(text or "")) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id here", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit(1) for name in ("size", "score", "tag", "hashes", "pages", "spans", "copies", "line")})
