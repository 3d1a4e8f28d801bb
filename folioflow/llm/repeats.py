"""Find passages that occur more than once in a corpus, without comparing documents in pairs.

Every window of ``window`` symbols (words or bytes) has an anchor: the least hash among its
grams. Equal windows have equal anchors, so it is enough to compare windows that share one.
Neighbouring windows with the same anchor form a segment. The work goes to and fro between
*blocks* of documents and *shards* of anchors, both of bounded size:

1. each block tells each shard the hashes of its segments;
2. each shard answers which anchors occur again, and picks one owner for each distinct segment;
3. blocks send those segments, the text only from its owner;
4. each shard hands its distinct segments to a ``judge``, which returns the repeated pieces;
5. each block removes those pieces from its documents.

A segment that thousands of documents share is sent once by each block and judged once, so
large groups of copies put no load on a single task. Documents are shuffled once: Spark
reuses that exchange in steps 1, 3 and 5.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from folioflow.llm import hashing

LAST = (1 << 63) - 1
BLOCK_BYTES = 6 << 20


@dataclass
class Segments:
    """The distinct segments of one shard, sorted by anchor.

    ``text`` holds each segment's bytes, ``anchor_at`` the anchor's place in symbols,
    ``first_id`` the smallest document id that has it, ``count`` its occurrences (2: or more).
    """

    anchor: np.ndarray
    text: list[bytes]
    anchor_at: np.ndarray
    first_id: np.ndarray
    count: np.ndarray


#: For each segment, the pieces (from, to, smallest id of a document that has the piece).
Judge = Callable[[Segments], list[list[tuple[int, int, int]]]]


@dataclass(frozen=True)
class Rule:
    """What counts as a symbol, how long a window and its grams are, and who judges.

    With ``first_stays``, for bytes only, the first occurrence of every repeated window stays whole:
    that of the smallest id, and there the leftmost. Pieces must then name their first document.
    """

    words: bool
    window: int
    gram: int
    judge: Judge
    first_stays: bool = False


class _Block:
    """The documents of one block in a fixed order, cut into segments."""

    def __init__(self, table: pa.Table, rule: Rule, shards: int):
        ids, texts = table["id"].to_pylist(), table["text"].to_pylist()
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.order], np.int64)
        self.texts = [texts[i] for i in self.order]
        self.buf = np.frombuffer(b"\n".join(self.texts), np.uint8) if rule.words else np.frombuffer(b"".join(self.texts), np.uint8)
        sizes = np.array([len(t) + rule.words for t in self.texts], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        if rule.words:
            self.starts, self.ends = hashing.word_spans(self.buf)
            symbols = hashing.word_hashes(self.buf, self.starts, self.ends)
            self.bounds = np.searchsorted(self.starts, self.offsets)
        else:
            symbols = self.buf
            self.bounds = self.offsets
        self.size = len(symbols)
        self.first, self.count, self.at, self.anchor, self.whole = hashing.anchor_runs(
            symbols, np.diff(self.bounds), rule.window, rule.gram)
        self.length = self.count + rule.window - 1
        shard = (self.anchor % np.uint64(shards)).astype(np.int64)
        self.by = np.lexsort((self.first, self.whole, self.anchor, shard))
        anchor, whole, shard = self.anchor[self.by], self.whole[self.by], shard[self.by]
        new = np.ones(len(anchor), bool)
        new[1:] = (np.diff(anchor) != 0) | (np.diff(whole) != 0)
        self.heads = np.flatnonzero(new)
        self.group = np.cumsum(new) - 1
        head_shard = shard[self.heads]
        self.shards = np.unique(head_shard)
        self.shard_from = np.searchsorted(head_shard, self.shards)
        self.shard_to = np.searchsorted(head_shard, self.shards, "right")
        self.many = np.minimum(np.diff(np.append(self.heads, len(anchor))), 2).astype(np.uint8)

    def document_of(self, symbol: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, symbol, "right") - 1

    def first_ids(self) -> np.ndarray:
        """The smallest document id of each distinct segment; documents are sorted by id."""
        return self.ids[self.document_of(self.first[self.by][self.heads])]

    def text(self, run: int) -> bytes:
        lo, hi = self.first[run], self.first[run] + self.length[run]
        lo, hi = (self.starts[lo], self.ends[hi - 1]) if hasattr(self, "starts") else (lo, hi)
        return self.buf[lo:hi].tobytes()


def _numbers(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def _schema(**fields: pa.DataType) -> pa.Schema:
    return pa.schema(list(fields.items()))


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


LONG, BLOB = pa.int64(), pa.binary()
PROBES = _schema(shard=LONG, block=LONG, anchors=BLOB, wholes=BLOB, many=BLOB)
ASKED = _schema(block=LONG, shard=LONG, asked=BLOB)
EVIDENCE = _schema(shard=LONG, block=LONG, place=BLOB, anchors=BLOB, wholes=BLOB, many=BLOB, first_id=BLOB,
                   anchor_at=BLOB, texts=pa.list_(BLOB))
PIECES = _schema(block=LONG, shard=LONG, place=BLOB, pieces=BLOB, piece_from=BLOB, piece_to=BLOB, piece_id=BLOB)
KEPT = _schema(kept=BLOB, n_units=LONG, n_removed=LONG, n_spans=LONG)


def _probe(rule: Rule, shards: int):
    def run(table: pa.Table) -> pa.Table:
        block, number = _Block(table, rule, shards), table["block"][0].as_py()
        heads = block.by[block.heads]
        anchors, wholes = (block.anchor[heads] >> np.uint64(32)).astype(np.uint32), block.whole[heads]
        return _table(PROBES, [
            (int(s), number, anchors[a:b].tobytes(), wholes[a:b].tobytes(), block.many[a:b].tobytes())
            for s, a, b in zip(block.shards, block.shard_from, block.shard_to, strict=True)])

    return run


def _ask(table: pa.Table) -> pa.Table:
    """0: the anchor occurs once; 1: it occurs again; 2: likewise, and this block sends the text."""
    anchors, wholes = _numbers(table, "anchors", np.uint32), _numbers(table, "wholes", np.uint64)
    many, blocks = _numbers(table, "many", np.uint8), np.array(table["block"].to_pylist())
    row = np.repeat(blocks, [len(x) for x in anchors])
    anchor, whole, count = map(np.concatenate, (anchors, wholes, many))
    by = np.lexsort((row, whole, anchor))
    new = np.ones(len(by), bool)
    new[1:] = np.diff(anchor[by]) != 0
    group = np.cumsum(new) - 1
    again = np.bincount(group, count[by])[group] >= 2
    new[1:] |= np.diff(whole[by]) != 0
    asked = np.empty(len(by), np.uint8)
    asked[by] = np.where(again, 1 + new, 0)
    cuts = np.cumsum([len(x) for x in anchors])[:-1]
    shard = table["shard"][0].as_py()
    return _table(ASKED, [(int(b), shard, x.tobytes()) for b, x in zip(blocks, np.split(asked, cuts), strict=True) if x.any()])


def _send(rule: Rule, shards: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _table(EVIDENCE, [])
        block, number = _Block(table, rule, shards), table["block"][0].as_py()
        place_of = dict(zip(block.shards.tolist(), zip(block.shard_from, block.shard_to, strict=True), strict=True))
        first_ids, rows = block.first_ids(), []
        for shard, asked in zip(answers["shard"].to_pylist(), _numbers(answers, "asked", np.uint8), strict=True):
            a, _ = place_of[shard]
            place = np.flatnonzero(asked)
            runs = block.by[block.heads[a + place]]
            own = runs[asked[place] == 2]
            rows.append((
                shard, number, place.astype(np.uint32).tobytes(),
                (block.anchor[runs] >> np.uint64(32)).astype(np.uint32).tobytes(), block.whole[runs].tobytes(),
                block.many[a + place].tobytes(), first_ids[a + place].tobytes(),
                (block.at[own] - block.first[own]).astype(np.int32).tobytes(), [block.text(r) for r in own]))
        return _table(EVIDENCE, rows)

    return run


def _judge(rule: Rule):
    def run(table: pa.Table) -> pa.Table:
        anchors, wholes = _numbers(table, "anchors", np.uint32), _numbers(table, "wholes", np.uint64)
        sizes = [len(x) for x in anchors]
        blocks = np.array(table["block"].to_pylist())
        anchor, whole = np.concatenate(anchors), np.concatenate(wholes)
        by = np.lexsort((np.repeat(blocks, sizes), whole, anchor))
        new = np.ones(len(by), bool)
        new[1:] = (np.diff(anchor[by]) != 0) | (np.diff(whole[by]) != 0)
        heads, group = np.flatnonzero(new), np.empty(len(by), np.int64)
        group[by] = np.cumsum(new) - 1
        owners = np.argsort(by[heads])  # owners sent their texts in the order of their rows
        texts = [t for row in table["texts"].to_pylist() for t in row]
        at = np.concatenate(_numbers(table, "anchor_at", np.int32))
        text, anchor_at = [b""] * len(heads), np.empty(len(heads), np.int32)
        for to, value, offset in zip(owners.tolist(), texts, at, strict=True):
            text[to], anchor_at[to] = value, offset
        first = np.concatenate(_numbers(table, "first_id", np.int64))[by]
        many = np.concatenate(_numbers(table, "many", np.uint8))[by].astype(np.int64)
        found = rule.judge(Segments(anchor[by][heads], text, anchor_at, np.minimum.reduceat(first, heads), np.add.reduceat(many, heads)))
        n = np.array([len(x) for x in found])
        flat = np.array([p for x in found for p in x], np.int64).reshape(-1, 3)
        begin = np.cumsum(n) - n
        shard, cuts, rows = table["shard"][0].as_py(), np.cumsum([0, *sizes]), []
        for k, place in enumerate(table["place"].to_pylist()):
            own = group[cuts[k] : cuts[k + 1]]
            pick = _ranges(begin[own], n[own])
            if len(pick):
                piece = flat[pick]
                rows.append((int(blocks[k]), shard, place, n[own].astype(np.uint32).tobytes(), piece[:, 0].astype(np.int32).tobytes(),
                             piece[:, 1].astype(np.int32).tobytes(), piece[:, 2].tobytes()))
        return _table(PIECES, rows)

    return run


def _ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers begin[0], ..., begin[0] + n[0] - 1, begin[1], ... one after another."""
    return np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _covered(starts: np.ndarray, window: int) -> np.ndarray:
    """Which symbols lie in a window that starts where ``starts`` is true."""
    sums = np.cumsum(starts, dtype=np.int32)
    sums[window:] -= sums[:-window].copy()
    return sums > 0


def _all_but_first(block: _Block, window: int, repeated: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bytes to remove so that the first occurrence of each repeated window stays.

    ``repeated`` tells which windows occur again, and ``later`` which of them an earlier document has.
    """
    own = np.flatnonzero(repeated & ~later)
    if len(own):
        hashes = hashing.byte_hashes_at(block.buf, own, window)
        _, first = np.unique(hashes ^ hashing.mix(block.ids[block.document_of(own)].astype(np.uint64)), return_index=True)
        own = own[first]
    stays = np.zeros(len(repeated), bool)
    stays[own] = True
    return _covered(repeated & ~stays, window) & ~_covered(stays, window)


def _remove(rule: Rule, shards: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, rule, shards)
        change, again = np.zeros(block.size + 1, np.int32), np.zeros(block.size + 1 if rule.first_stays else 0, np.int32)
        beyond = rule.window - 1 if rule.first_stays else 0  # then windows are marked by their starts
        place_of = dict(zip(block.shards.tolist(), block.shard_from.tolist(), strict=True))
        runs_to = np.append(block.heads[1:], len(block.by))
        columns = [_numbers(answers, n, k) for n, k in (("place", np.uint32), ("pieces", np.uint32), ("piece_from", np.int32), ("piece_to", np.int32), ("piece_id", np.int64))]
        for shard, place, n, lo, hi, first_id in zip(answers["shard"].to_pylist(), *columns, strict=True):
            head = place_of[shard] + place.astype(np.int64)
            size = runs_to[head] - block.heads[head]
            runs = block.by[_ranges(block.heads[head], size)]
            n = n.astype(np.int64)
            pick = _ranges(np.repeat(np.cumsum(n) - n, size), np.repeat(n, size))
            origin = np.repeat(block.first[runs], np.repeat(n, size))
            mine = first_id[pick] < block.ids[block.document_of(origin)]
            np.add.at(change, (origin + lo[pick])[mine], 1)
            np.add.at(change, (origin + hi[pick])[mine] - beyond, -1)
            if rule.first_stays:
                np.add.at(again, origin + lo[pick], 1)
                np.add.at(again, origin + hi[pick] - beyond, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        if rule.first_stays:
            gone = _all_but_first(block, rule.window, np.cumsum(again[:-1], dtype=np.int32) > 0, gone)
        kept, sizes, removed, spans = [], [], [], []
        for k, text in enumerate(block.texts):
            lo, hi = block.bounds[k], block.bounds[k + 1]
            out = gone[lo:hi]
            sizes.append(int(hi - lo))
            removed.append(int(out.sum()))
            spans.append(int(out[:1].sum() + (np.diff(out.astype(np.int8)) == 1).sum()))
            if not rule.words:
                kept.append(text if not removed[-1] else np.frombuffer(text, np.uint8)[~out].tobytes())
            else:
                left = np.flatnonzero(~out) + lo
                kept.append(b" ".join(text[a:b] for a, b in zip(
                    (block.starts[left] - block.offsets[k]).tolist(), (block.ends[left] - block.offsets[k]).tolist(), strict=True)))
        out = _table(KEPT, list(zip(kept, sizes, removed, spans, strict=True)))
        return out.add_column(0, "row", table["row"].take(pa.array(block.order, LONG)))

    return run


def remove_repeats(docs: DataFrame, rule: Rule, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from every text the pieces that the rule's judge finds repeated.

    Returns one row per row of ``docs``: ``row`` (a struct of its columns but the text),
    ``kept`` (binary), ``n_units``, ``n_removed`` and ``n_spans``. A null text counts as
    empty, a null id as larger than every other; rows may repeat, each counts for itself.
    """
    no_id, place = F.lit(LAST), ["id", "text"]
    if rule.first_stays:  # rows with one id meet in one block, where the first is found
        no_id, place = F.xxhash64(text_column).bitwiseAND(F.lit(LAST)).bitwiseOR(F.lit(1 << 62)), ["id"]
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = max(1, -(-size // BLOCK_BYTES))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), no_id).alias("id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
        F.struct(*rest).alias("row"),
    ).withColumn("block", F.pmod(F.xxhash64(*place), F.lit(parts)))
    by_block = texts.groupBy("block")
    probes = by_block.applyInArrow(_probe(rule, parts), from_arrow_schema(PROBES))
    asked = probes.groupBy("shard").applyInArrow(_ask, from_arrow_schema(ASKED))
    evidence = by_block.cogroup(asked.groupBy("block")).applyInArrow(_send(rule, parts), from_arrow_schema(EVIDENCE))
    pieces = evidence.groupBy("shard").applyInArrow(_judge(rule), from_arrow_schema(PIECES))
    schema = T.StructType([texts.schema["row"], *from_arrow_schema(KEPT).fields])
    return by_block.cogroup(pieces.groupBy("block")).applyInArrow(_remove(rule, parts), schema)
