"""Group the spelling variants of words: each word points to its much more frequent neighbour.

Two words are near if one inserted, deleted or replaced character turns one into the other. The search for near words
knows how common each pair of letters (a gram) is:

1. A word's prefix is its three rarest grams. Two of them that don't overlap, chosen for the least total frequency,
   are its pivots. One edit spoils one pivot at most.
2. Of two near words, a pivot of the one with the rarer prefix is left in the prefix of the other. It limits where the
   gram stands there: the edit is on one side of it, and on the other side both words are equal to their ends.
3. Words that share such a gram and side are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from folioflow.session import scratch_path

#: Letters of Latin-1 and the two signs among them.
LETTERS = "A-Za-zÀ-ÿ"
SLOTS = 1 << 16
MODULUS, BASE = (1 << 61) - 1, 0x9E3779B97F4A7
WORDS = pa.schema([("word", pa.string()), ("n", pa.int64())])
GRAMS = pa.schema([("slot", pa.int32()), ("n", pa.int64())])
KEYS = pa.schema([("key", pa.int64()), ("word", pa.string()), ("last", pa.int32()), ("pivot", pa.bool_())])


def count_words(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, most_held: int = 500_000) -> DataFrame:
    """How often each word occurs in all texts (``word``, ``n``), A to Z in lower case.

    Words are runs of letters of at least ``least_length`` characters. Tasks add up their own words first.
    """
    run_of_letters = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for table in tables:
            for text in table["text"]:
                held.update(run_of_letters.findall((text.as_py() or "").encode().lower().decode()))  # of bytes, lower() changes A to Z only
                if len(held) > most_held:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=WORDS)
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=WORDS)

    parts = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, from_arrow_schema(WORDS))
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _slot(gram: str) -> int:
    return (ord(gram[0]) * 0x9E3779B1 + ord(gram[1]) * 0x85EBCA77 >> 7) % SLOTS


def gram_order(words: DataFrame) -> np.ndarray:
    """The place of each gram among all, the rarest first, in a table of one size for any vocabulary."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for table in tables:
            for word in table["word"].to_pylist():
                held.update(map(str.__add__, word, word[1:]))
        total = np.zeros(SLOTS, np.int64)
        for gram, n in held.items():
            total[_slot(gram)] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], schema=GRAMS)

    out = np.zeros(SLOTS, np.int64)
    for row in words.select("word").mapInArrow(count, from_arrow_schema(GRAMS)).groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.slot] = row.n
    return out


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of the two grams with the least total frequency among those that don't overlap.

    ``grams`` are places and frequencies, by place. ``best`` is the cheapest gram that ends before the current one.
    """
    best, chosen, least, waiting = None, (0, 0), None, 0
    for place, cost in grams:
        while grams[waiting][0] <= place - 2:
            if best is None or grams[waiting][1] < best[1]:
                best = grams[waiting]
            waiting += 1
        if best is not None and (least is None or best[1] + cost < least):
            chosen, least = (best[0], place), best[1] + cost
    return chosen


def _keys_of(word: str, frequency: np.ndarray, order: np.ndarray) -> tuple[int, list[int], list[int]]:
    """The place of the last gram of the prefix in the common order, and the keys of the pivots and of the prefix.

    A key stands for a gram with all text on its left, or with all text on its right.
    """
    slots = [_slot(word[i : i + 2]) for i in range(len(word) - 1)]
    places = order[slots].tolist()
    last = sorted(places)[2]
    left, right = [0], [0]
    for c, d in zip(map(ord, word), map(ord, reversed(word)), strict=True):
        left.append((left[-1] * BASE + c) % MODULUS)
        right.append((right[-1] * BASE + d) % MODULUS)
    prefix = [i for i, place in enumerate(places) if place <= last]
    a, b = pivots([(i, int(frequency[slots[i]])) for i in prefix])
    size = len(word)
    return last, [left[a + 2], -right[size - b]], [k for i in prefix for k in (left[i + 2], -right[size - i])]


def _add_keys(frequency: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    order = np.empty(SLOTS, np.int32)
    order[np.argsort(frequency, kind="stable")] = np.arange(SLOTS)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at in range(0, table.num_rows, 1000):
                rows = []
                for word in table["word"].slice(at, 1000).to_pylist():
                    last, own, prefix = _keys_of(word, frequency, order)
                    rows += [(key, word, last, True) for key in own] + [(key, word, last, False) for key in prefix]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), KEYS, strict=True)], schema=KEYS)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart (``word``, ``other``), each pair in both directions.

    Every word has four characters or more and occurs once in ``words``.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "grams")
    words.select("word").mapInArrow(_add_keys(gram_order(words)), from_arrow_schema(KEYS)).write.parquet(path)
    keys = spark.read.schema(from_arrow_schema(KEYS)).parquet(path)
    own = keys.where("pivot").select("key", F.col("word").alias("a"), F.col("last").alias("last_a"))
    met = keys.where(~F.col("pivot")).select("key", F.col("word").alias("b"), F.col("last").alias("last_b"))
    a, b = F.col("a"), F.col("b")
    may = (F.col("last_a") <= F.col("last_b")) & (F.abs(F.length(a) - F.length(b)) <= 1) & (a != b)
    pairs = own.join(met, "key").where(may).where(F.levenshtein(a, b, 1) == 1)
    once = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = F.explode(F.array(F.struct(a.alias("word"), b.alias("other")), F.struct(b.alias("word"), a.alias("other"))))
    return once.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one. Each round doubles the length of the steps."""
    spark = forms.sparkSession
    steps = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        path = scratch_path(spark, "roots")
        steps.write.parquet(path)
        steps = spark.read.schema("word string, root string").parquet(path)
        later = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(later, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(later, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts, each with the more frequent word that it seems to be a variant of.

    A word's ``form`` is its most frequent near word, the first in code-point order on ties, if that occurs at least
    ``times`` as often. Following forms leads to the ``root``, the word itself if it has no form. Returns ``word``,
    ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and ``form_n`` (the form's occurrences). Null and
    empty texts have no words, and repeated rows count each time.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "vocabulary")
    count_words(docs, text_column, least_length, least_count).write.parquet(path)
    words = spark.read.schema(from_arrow_schema(WORDS)).parquet(path)
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    found = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    much = -F.col("best.n") >= times * F.col("n")
    forms = found.select("word", F.when(much, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, -F.col("best.n")).alias("form_n"))
    saved = scratch_path(spark, "forms")
    forms.write.parquet(saved)
    forms = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(saved)
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
