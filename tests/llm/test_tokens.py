import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwright.llm import alignment, byte_pairs, jobs
from cardwright.llm.saved import saved

#: Texts made up for the tests: special tokens' own strings, letters that change their number, joined and split characters.
TEXTS = ("Hello  world's <|endoftext|> 12 Ünï", "ΑΣ ΑΣ̇ İ ẞ é", "a\x1cb \x85 c​", "한 \U0001F600!!", "<s> </s> <0x41> <unk>",
         "tabs\tand\n\n  lines \n ", " lead", "literal ▁ mark", "x" * 3000, "\x00", "don't we'LL 漢字かな", "nul\x00 é", "gap" + " \n" * 200_000 + "end")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_tokenizer_file(spark, odd_docs, folder):
    vocabulary = byte_pairs.read_vocabulary(f"{folder}/word_bpe_49k.json")
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    docs = docs.withColumn("ids", F.lit("replaced")).withColumn("other", F.lit(1))
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary)
    assert coded.columns == ["doc_id", "text", "other", "ids", "decoded"]
    rows = coded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    odd = spark.createDataFrame([(None,), ([],), ([-1, None, 49407],)], "ids array<int>")
    assert [r.decoded for r in byte_pairs.decode_ids(odd, vocabulary).collect()] == ["", "", "  <|endoftext|>"]


def expected_alignment(texts, folder):
    """Per text: tokens, groups, links and the links' counts, token by token in plain Python."""
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: i for i, c in enumerate(byte_pairs.byte_characters())}
    found, holders = [], Counter()
    for text in texts:
        a = [(n, bytes(byte_of[c] for c in first.id_to_token(n))) for n in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(n, bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode())
             for n in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            found.append((0, 0, "", []))
            continue
        spans = []
        for side in (a, b):
            end, out = 0, []
            for n, token in side:
                out.append((n, end, end + len(token)))
                end += len(token)
            spans.append(out)
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        cells = [defaultdict(list), defaultdict(list)]
        for side, cell in zip(spans, cells):
            for n, _, e in side:
                cell[bisect_left(common, e)].append(str(n))
        groups = ";".join("|".join(",".join(cell[g]) for cell in cells) for g in range(len(common)))
        links, j = [], 0
        for n, start, end in spans[0]:
            while spans[1][j][2] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < end:
                links.append((n, spans[1][k][0]))
                k += 1
        holders.update(set(links))
        found.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (n, _), count in holders.items():
        highest[n] = max(highest[n], count)
    return [(na, nb, groups.count("|"), len(links), sum(holders[x] == highest[x[0]] for x in links), sum(holders[x] for x in links), groups)
            for na, nb, groups, links in found]


def test_alignment_equals_plain_python(spark, odd_docs, folder, scratch, sf001):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    docs = docs.union(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("doc_id % 5 = 0"))
    pair = alignment.read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    got = alignment.count_links(saved(alignment.align_tokens(docs.repartition(5), pair), f"{scratch}/aligned"))
    got = Counter((r.doc_id, r.n_first, r.n_second, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got.collect())
    rows = docs.collect()
    wanted = Counter((r.doc_id, *found) for r, found in zip(rows, expected_alignment([r.text for r in rows], folder)))
    assert [row[:7] for row in got - wanted] == [row[:7] for row in wanted - got] == []
    assert alignment.count_links(saved(alignment.align_tokens(docs.limit(0), pair), f"{scratch}/none")).count() == 0


def test_jobs_give_digests(spark, folder, sf001):
    coded = jobs.byte_pair_codes(spark, sf001).first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("doc_id") == coded.doc_id).first().text
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ids = library.encode(text or "", add_special_tokens=False).ids
    assert coded.n_tokens == len(ids) and coded.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert coded.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    aligned = jobs.token_alignment(spark, sf001)
    assert aligned.where("(n_a = 0) <> (groups_sha256 = '')").count() == 0 and aligned.where("n_a > 0").count() > 900
