"""Remove word passages that an earlier document already has, with suffix automata.

The reference text is split into shards by the anchors of its passages (see ``repeats``), and
each shard gets a suffix automaton whose states know the first document of every substring.
Streaming a passage through it gives the matching statistics: at each word, the longest
match that ends there and who had it first. A passage only visits the shard that can hold
its matches. Automata are not broadcast, since those of a whole corpus have no bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm import hashing, repeats


class SuffixAutomaton:
    """All substrings of several sequences, each with the smallest id of a sequence that has it."""

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [repeats.LAST]

    def _copy(self, state: int, before: int, symbol: int) -> int:
        """Split off from ``state`` its substrings that end a match of ``before``."""
        new = len(self.link)
        self.step.append(self.step[state].copy())
        self.link.append(self.link[state])
        self.length.append(self.length[before] + 1)
        self.first.append(repeats.LAST)
        self.link[state] = new
        while before >= 0 and self.step[before].get(symbol) == state:
            self.step[before][symbol] = new
            before = self.link[before]
        return new

    def add(self, symbols: list[int], owner: int) -> None:
        step, link, length, first = self.step, self.link, self.length, self.first
        last = 0
        for symbol in symbols:
            known = step[last].get(symbol)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._copy(known, last, symbol)
            else:
                new, at = len(link), last
                step.append({})
                length.append(length[last] + 1)
                link.append(0)
                first.append(repeats.LAST)
                while at >= 0 and symbol not in step[at]:
                    step[at][symbol] = new
                    at = link[at]
                if at >= 0:
                    known = step[at][symbol]
                    link[new] = known if length[known] == length[at] + 1 else self._copy(known, at, symbol)
                last = new
            if owner < first[last]:
                first[last] = owner

    def finish(self) -> None:
        """Tell every state the first owner among the longer substrings that end with its own."""
        first, link = self.first, self.link
        for state in np.argsort(self.length)[:0:-1].tolist():
            up = link[state]
            if first[state] < first[up]:
                first[up] = first[state]

    def owners(self, symbols: list[int], window: int) -> list[int]:
        """For each run of ``window`` symbols, the first owner of it (LAST if there is none)."""
        step, link, length, first = self.step, self.link, self.length, self.first
        state = matched = 0
        out = []
        for n, symbol in enumerate(symbols, 1):
            while state and symbol not in step[state]:
                state = link[state]
                matched = length[state]
            if symbol in step[state]:
                state, matched = step[state][symbol], matched + 1
            while state and length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            if n >= window:
                out.append(first[state] if matched >= window else repeats.LAST)
        return out


def first_owners(window: int, shard: repeats.Segments) -> list[list[tuple[int, int, int]]]:
    """The pieces of each segment that some document has, with the first such document."""
    joined = np.frombuffer(b"\n".join(shard.text), np.uint8)
    starts, ends = hashing.word_spans(joined)
    words = hashing.word_hashes(joined, starts, ends).tolist()
    cuts = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in shard.text])).tolist()
    segments = [words[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    automaton = SuffixAutomaton()
    for segment, owner in zip(segments, shard.first_id.tolist(), strict=True):
        automaton.add(segment, owner)
    automaton.finish()
    out = []
    for segment in segments:
        pieces: list[tuple[int, int, int]] = []
        for at, owner in enumerate(automaton.owners(segment, window)):
            if pieces and pieces[-1][2] == owner:
                pieces[-1] = (pieces[-1][0], at + window, owner)
            else:
                pieces.append((at, at + window, owner))
        out.append(pieces)
    return out


def remove_earlier_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller id.

    Words are runs of bytes other than space and 0x09 to 0x0D; kept words are joined by one
    space. Adds ``kept`` (the text left), ``n_words``, ``n_removed`` and ``n_spans`` to the
    columns of ``docs`` but the text, in the struct ``row``. Null texts count as empty, a
    null id as larger than every other; rows with the same id never remove each other's words.
    """
    rule = repeats.Rule(words=True, window=window, gram=min(4, window), judge=partial(first_owners, window))
    return repeats.remove_repeats(docs, rule, id_column, text_column).withColumnRenamed("n_units", "n_words")


def documents_without_earlier_passages(spark, folder: str) -> DataFrame:
    """What is left of each document once passages of 13 words that an earlier one has are gone?"""
    out = remove_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")
