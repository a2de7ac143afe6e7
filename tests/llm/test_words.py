import random

import numpy as np
import pyarrow as pa

from cardwright.llm.words import BLOCK, RunHashes, Words, _powers


def test_words_of_long_texts_hash_like_those_of_short_ones():
    pick = random.Random(3)
    # Words made up for the test: one is longer than a block, others stand across the border of two blocks.
    words = ["x" * (BLOCK + 7), *("w" * pick.randrange(1, 9) + str(pick.randrange(50)) for _ in range(BLOCK // 2))]
    long = Words(pa.array([" ".join(words), None, " \t"]))
    short = Words(pa.array(words))
    assert np.array_equal(long.hashes, short.hashes)
    assert long.row_starts.tolist() == [0, len(words), len(words), len(words)]
    assert len(set(short.hashes.tolist())) == len(set(words))


def test_equal_runs_hash_alike_wherever_they_stand():
    run = np.random.default_rng(0).integers(1, 1 << 62, 60).astype(np.uint64)
    values = np.concatenate([run, np.arange(3 * BLOCK, dtype=np.uint64), run])
    hashes = RunHashes(values)
    first, last = hashes(np.array([0, len(values) - 60]), np.array([60, len(values)]))
    assert first == last != hashes(np.array([1]), np.array([61]))[0]


def test_kept_tables_stay_small():
    Words(pa.array(["some words " * 500_000]))
    assert _powers.cache_info().currsize <= 8 and len(_powers(3)) == BLOCK
