"""Remove long byte strings that occur more than once, with an enhanced suffix array.

Each shard (see ``repeats``) sorts the suffixes of its segments that start at their anchors,
and scans the common prefixes of neighbours with a stack. That yields the interval tree: each
interval is a string with all its occurrences. Where the bytes to the left differ, the string
can't be extended for all of them, so the longest left extension of each occurrence is
found among the members of its interval.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm import repeats


def common_prefixes(texts: list[bytes]) -> list[int]:
    """The length of the common prefix of each text and the next one."""
    out = []
    for a, b in zip(texts, texts[1:], strict=False):
        size = min(len(a), len(b))
        if a[:size] == b[:size]:
            out.append(size)
            continue
        lo = 0
        while size - lo > 1:
            middle = (lo + size) // 2
            if a[lo:middle] == b[lo:middle]:
                lo = middle
            else:
                size = middle
        out.append(lo)
    return out


def intervals(prefixes: list[int]):
    """Each interval of the common-prefix tree as (depth, first, last), from one scan with a stack."""
    stack = [(0, 0)]
    for at, depth in enumerate([*prefixes, 0]):
        first = at
        while stack[-1][0] > depth:
            found, first = stack.pop()
            yield found, first, at
        if depth > stack[-1][0]:
            stack.append((depth, first))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], least: int):
    """Strings of ``least`` bytes or more around a common anchor that occur at least twice.

    ``lefts`` has the bytes before each anchor in reverse, ``rights`` those from it on.
    Yields (bytes to the left, bytes to the right, members) for each maximal repeat.
    """
    by = sorted(range(len(rights)), key=rights.__getitem__)
    for depth, first, last in intervals(common_prefixes([rights[i] for i in by])):
        members = sorted(by[first : last + 1], key=lefts.__getitem__)
        for extension, a, b in _left_extensions([lefts[i] for i in members], least - depth):
            yield extension, depth, members[a : b + 1]


def _left_extensions(lefts: list[bytes], least: int):
    """Groups that agree on at least ``least`` bytes to the left, longest agreement first."""
    if len(lefts) > 1 and least <= 0:
        yield 0, 0, len(lefts) - 1
    yield from (x for x in intervals(common_prefixes(lefts)) if x[0] >= least)


def repeated_pieces(least: int, shard: repeats.Segments, name_first: bool = False) -> list[list[tuple[int, int, int]]]:
    """The pieces of each segment that occur again anywhere; ids play no part unless ``name_first`` asks for the smallest."""
    ids = shard.first_id.tolist() if name_first else [-repeats.LAST] * len(shard.text)
    out = [[(0, len(t), i)] if c > 1 else [] for t, c, i in zip(shard.text, shard.count.tolist(), ids, strict=True)]
    cuts = [0, *(np.flatnonzero(np.diff(shard.anchor)) + 1).tolist(), len(shard.text)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b - a < 2 or not name_first and all(out[a:b]):
            continue
        at = shard.anchor_at[a:b].tolist()
        lefts = [t[:p][::-1] for t, p in zip(shard.text[a:b], at, strict=True)]
        rights = [t[p:] for t, p in zip(shard.text[a:b], at, strict=True)]
        for left, right, members in maximal_repeats(lefts, rights, least):
            first = min(ids[a + i] for i in members)
            for i in members:
                out[a + i].append((at[i] - left, at[i] + right, first))
    return out


def remove_repeated_strings(docs: DataFrame, least: int = 200, id_column: str = "doc_id", text_column: str = "text",
                            first_stays: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``least`` bytes that also starts anywhere else.

    Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to the columns of
    ``docs`` but the text, in the struct ``row``. Null texts count as empty. A repeated row
    is another place, so both lose their long strings. With ``first_stays`` each string of
    ``least`` bytes stays where it occurs first: in the document with the smallest id, at the leftmost place.
    """
    rule = repeats.Rule(words=False, window=least, gram=min(24, least), judge=partial(repeated_pieces, least, name_first=first_stays), first_stays=first_stays)
    return repeats.remove_repeats(docs, rule, id_column, text_column).withColumnRenamed("n_units", "n_bytes")


def documents_without_repeated_strings(spark, folder: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that occur elsewhere are gone?"""
    out = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
