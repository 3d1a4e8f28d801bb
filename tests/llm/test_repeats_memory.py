"""The search for repeated strings works on bytes as they are, with little memory beside them."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa

from folioflow.llm import hashing, repeats
from folioflow.llm.suffix_array_dedup import repeated_pieces


def test_hashes_of_some_windows_are_those_of_all():
    buf = np.random.default_rng(1).integers(0, 256, hashing.SLICE + 900).astype(np.uint8)
    every = hashing.gram_hashes(hashing.BYTE_SYMBOLS[buf], 200)
    starts = np.array([0, 5, hashing.SLICE - 1, hashing.SLICE, hashing.SLICE + 3, len(buf) - 200])
    assert (hashing.byte_hashes_at(buf, starts, 200) == every[starts]).all()


def test_a_block_needs_few_times_its_size():
    rule = repeats.Rule(words=False, window=200, gram=24, judge=partial(repeated_pieces, 200, name_first=True), first_stays=True)
    letters = np.random.default_rng(2).integers(97, 123, 6_000_000).astype(np.uint8).tobytes()
    table = pa.table({"id": [1, 2], "text": [letters[:3_000_000], letters[3_000_000:]], "block": [0, 0]})
    again = np.zeros(len(letters), bool)
    again[1000:2000] = True
    tracemalloc.start()
    gone = repeats._all_but_first(repeats._Block(table, rule, 1), rule.window, again, np.zeros(len(letters), bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not gone.any() and peak < 24 * len(letters)
