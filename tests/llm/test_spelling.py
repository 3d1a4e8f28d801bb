"""Near words and their groups against a comparison of all pairs."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioflow.llm import spelling


def near(a: str, b: str) -> bool:
    """Does one inserted, deleted or replaced character turn one word into the other?"""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def groups(counts: dict[str, int]) -> list[tuple]:
    others = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in others.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(others[word]), counts[form[word]] if word in form else None))
    return sorted(out)


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    random = np.random.default_rng(4)
    out: dict[str, int] = {}
    for letters in ("ab", "abcdeé", "etaoinshrdlu"):
        for _ in range(150):
            word = "".join(random.choice(list(letters), random.integers(5, 9)))
            at = int(random.integers(len(word)))
            for variant in (word, word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "e" + word[at + 1 :]):
                if len(variant) >= 5:
                    out[variant] = int(random.integers(3, 40))
    return out | {"a" * 3000: 3, "a" * 3001: 9, "a" * 2999: 4}


def test_groups_equal_a_comparison_of_all_pairs(spark, vocabulary):
    words = [w for w, n in vocabulary.items() for _ in range(n)]
    np.random.default_rng(5).shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    rows = [(t.upper() if "é" not in t and i % 2 else t, "clash") for i, t in enumerate(texts)] + [(None, "x"), ("", None), ("1 2 3 abc", "y")]
    docs = spark.createDataFrame(rows, "text string, word string").repartition(4)
    assert sorted(map(tuple, spelling.group_variants(docs).collect())) == groups(vocabulary)


def test_chains_lead_to_the_last_form(spark):
    counts = {"aaaaa" + "b" * i: 3 * 2**i for i in range(9)}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    assert {r.root for r in spelling.group_variants(docs).collect()} == {"aaaaabbbbbbbb"}


def test_empty_tables_and_rare_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([("single words only",)], "text string")).count() == 0


@given(st.lists(st.integers(0, 50), min_size=3, max_size=9), st.data())
def test_pivots_are_the_cheapest_pair_without_overlap(costs, data):
    places = sorted(data.draw(st.sets(st.integers(0, 12), min_size=len(costs), max_size=len(costs))))
    grams = list(zip(places, costs, strict=True))
    a, b = spelling.pivots(grams)
    cost = dict(grams)
    assert b - a >= 2
    assert cost[a] + cost[b] == min(cost[p] + cost[q] for p in places for q in places if q - p >= 2)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Größe GRößE größe, déjà-vu÷x ŒUVRE œuvre",)], "text string")
    want = Counter({"größe": 3, "vu÷x": 1, "déjà": 1, "uvre": 2})
    assert {r.word: r.n for r in spelling.count_words(docs, least_length=4, least_count=1).collect()} == want
