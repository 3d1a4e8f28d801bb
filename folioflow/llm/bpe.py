"""Byte-level BPE as a streaming transducer with bounded lookahead, and its decoder.

A text is cut where white space begins: no token reaches across. What lies between two
cuts is merged once for many texts. A run without a cut can have any length, so it passes
through a window: ``lookahead`` follows from the merge list and says how many bytes at the
window's end may still change, and tokens before them are final.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The characters that the split pattern's \\s matches.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
#: How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CHUNK = regex.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_DOUBLE_SPACES = [c + " " for c in SPACES]
_NONE = np.int32(1 << 30)


def _bytes_of_characters() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Chunks(dict):
    """Token ids (int32, as bytes) of the chunks of recent texts.

    ``text.split(" ")`` leaves out the space before a chunk, so a key stands for a space
    and the key's characters. When it is full, its chunks become the older ones. Those that
    occur again come back, so that common chunks are encoded once, and the others are forgotten.
    """

    def __init__(self, most: int = 600_000):
        super().__init__()
        self.most, self.older = most, {}

    def missing(self, chunks: set[str]) -> set[str]:
        """Those of the chunks that have to be encoded."""
        new = chunks.difference(self)
        if len(self) + len(new) > self.most:
            self.older = dict(self)
            self.clear()
            new = chunks
        again = [c for c in new if c in self.older]
        self.update(zip(again, map(self.older.__getitem__, again), strict=True))
        return new.difference(again)


def chunks_of(text: str) -> tuple[str, list[str]]:
    """The first chunk as it is, and the others without the space they begin with.

    A cut is where white space follows another character. Chunks that begin with other
    white space, or with more than one, stay in one piece with the chunk before.
    """
    if not any(double in text for double in _DOUBLE_SPACES):
        first, *rest = text.split(" ")
        return first, rest
    parts: list[str] = []
    head = ""
    for part in _CHUNK.findall(text):
        if part[0] == " ":
            parts.append(part[1:])
        elif parts:
            parts[-1] += part
        else:
            head += part
    return head, parts


class Merges:
    """The vocabulary and merge list of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = _bytes_of_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {bytes(byte[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        self.token = [b""] * (1 + max(*vocab.values(), *self.special.values()))
        for text, number in [*vocab.items(), *((k.encode(), v) for k, v in self.special.items())]:
            self.token[number] = text
        self.of_byte = np.array([vocab[bytes([b])] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        sides = [[bytes(byte[c] for c in side) for side in pair] for pair in pairs]
        self.left = np.array([vocab[a] for a, _ in sides], np.int64)
        self.right = np.array([vocab[b] for _, b in sides], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in sides], np.int32)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.levels = self._hash_levels()

    def _hash_levels(self) -> list[tuple[np.ndarray, np.ndarray, np.uint64]]:
        """Hash tables from a pair to its rank; what doesn't fit in one goes to the next."""
        keys, ranks, levels = (self.left << 32) | self.right, np.arange(len(self.left), dtype=np.int32), []
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(levels))
            slot = (keys.astype(np.uint64) * factor) >> np.uint64(46)
            table, value = np.full(1 << 18, -1, np.int64), np.full(1 << 18, _NONE, np.int32)
            table[slot[::-1]], value[slot[::-1]] = keys[::-1], ranks[::-1]
            levels.append((table, value, factor))
            rest = table[slot] != keys
            keys, ranks = keys[rest], ranks[rest]
        return levels

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the merge list, or a large number."""
        keys = (left.astype(np.int64) << 32) | right
        out = np.full(len(keys), _NONE, np.int32)
        for table, value, factor in self.levels:
            slot = (keys.astype(np.uint64) * factor) >> np.uint64(46)
            out = np.where(table[slot] == keys, value[slot], out)
        return out

    @cached_property
    def lookahead(self) -> int:
        """How many bytes before the end of a run can still change when the run goes on.

        What follows can take a token away or not, and so decide a later merge to its left.
        Going through the merges by rank gives the farthest place that such a chain reaches.
        """
        reach = [len(t) for t in self.token]
        for a, b, ab in zip(self.left.tolist(), self.right.tolist(), self.merged.tolist(), strict=True):
            far = reach[b] + len(self.token[a])
            reach[ab] = max(reach[ab], far, reach[a])
            reach[a] = max(reach[a], far)
        return max(reach)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, and where those of each word begin, and the end.

        Merges in all words at a time, by the least rank of each.
        """
        sizes = np.array([len(w) for w in words])
        token = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_token, done_word = [], []
        while len(token):
            rank = np.full(len(token), _NONE, np.int32)
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(token[:-1], token[1:]), _NONE)
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
            active = least < _NONE
            if not active.all():
                done_token.append(token[~active])
                done_word.append(word[~active])
                token, word, rank, least = token[active], word[active], rank[active], least[active]
            hit = np.flatnonzero(rank == least)
            if len(hit) > 1:  # in a run of equal tokens, every other pair
                run = np.diff(hit, prepend=-2) != 1
                hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))) % 2 == 0]
            token[hit] = self.merged[rank[hit]]
            keep = np.ones(len(token), bool)
            keep[hit + 1] = False
            token, word = token[keep], word[keep]
        token, word = np.concatenate([*done_token, token]), np.concatenate([*done_word, word])
        by = np.argsort(word, kind="stable")
        return token[by], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])

    def merge_stream(self, run: bytes, window: int | None = None) -> Iterator[np.ndarray]:
        """The tokens of a run of any length, given out as soon as nothing can change them."""
        window, at = max(window or 0, self.lookahead * 4), 0
        while at < len(run):
            tokens, _ = self.merge([run[at : at + window]])
            if at + window < len(run):
                ends = np.cumsum([len(self.token[t]) for t in tokens.tolist()])
                tokens = tokens[: np.searchsorted(ends, window - self.lookahead, "right")]
                at += int(ends[len(tokens) - 1])
            else:
                at = len(run)
            yield tokens

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a text without a cut, as int32."""
        out = []
        for part in self.split_special.split(chunk) if self.split_special else [chunk]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32))
                continue
            words = [w.encode() for w in SPLIT.findall(part)]
            if any(len(w) > 4 * self.lookahead for w in words):
                out += [t for w in words for t in self.merge_stream(w)]
            elif words:
                out.append(self.merge(words)[0])
        return b"".join(t.astype(np.int32).tobytes() for t in out)


class Encoder:
    """Texts to token ids, with a bounded memory of chunks."""

    def __init__(self, merges: Merges):
        self.merges, self.known = merges, Chunks()

    def _merge_all(self, chunks: list[str]) -> list[bytes]:
        """What ``encode_chunk`` gives for each chunk, for all of them at a time."""
        plain = [c for c in chunks if c and len(c) < 200 and "<" not in c]
        words = [SPLIT.findall(c) for c in plain]
        tokens, begin = self.merges.merge([w.encode() for ws in words for w in ws]) if plain else (np.empty(0, np.int32), np.zeros(1, np.int64))
        flat, cuts = tokens.tobytes(), (4 * begin[np.cumsum([0, *map(len, words)])]).tolist()
        known = dict(zip(plain, (flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
        return [known[c] if c in known else self.merges.encode_chunk(c) for c in chunks]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        parts = [chunks_of(t) for t in texts]
        new = self.known.missing(set().union(*(rest for _, rest in parts)))
        merged = self._merge_all([head for head, _ in parts] + [" " + c for c in new])
        self.known.update(zip(new, merged[len(parts) :], strict=True))
        for head, (_, rest) in zip(merged, parts, strict=False):
            yield np.frombuffer(head + b"".join(map(self.known.__getitem__, rest)), np.int32)


def decode(token: list[bytes], ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
    """The text of the ids piece by piece; a character may begin in one and end in the next."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield state.decode(b"".join(map(token.__getitem__, ids[at : at + step].tolist())))
    yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load_merges(path: str) -> Merges:
    return Merges(path)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so that later ones know the chunks of earlier ones."""
    return Encoder(load_merges(path))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on this machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def batches(texts: list, most: int = 2_000_000) -> Iterator[list]:
    """Lists of texts with about ``most`` characters each; a longer text is alone."""
    out, size = [], 0
    for text in texts:
        if out and size + len(text) > most:
            yield out
            out, size = [], 0
        out.append(text)
        size += len(text)
    if out:
        yield out


def encode_and_decode(docs: DataFrame, text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of every text (``ids``) and the text that they give back (``decoded``).

    Special tokens written in a text become their own ids; none is added. A null text gives
    no ids and an empty text. Columns of ``docs`` with the two new names are replaced.
    ``tokenizer`` is the path of a vocabulary file that every worker has; by default the one
    of 50,257 tokens in TOKENIZER_DIR.
    """

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer or tokenizer_path())
        for table in tables:
            at = 0
            for texts in batches([t or "" for t in table[text_column].to_pylist()]):
                ids = list(encoder.encode(texts))
                decoded = ["".join(decode(encoder.merges.token, x)) for x in ids]
                offsets = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                part, at = table.slice(at, len(texts)), at + len(texts)
                columns = [part[c] for c in kept] + [
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "ids", "decoded"])

    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    added = [T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType())]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def documents_as_tokens(spark, folder: str) -> DataFrame:
    """How many tokens has each document, and do they give back its text? Digests of both."""
    out = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
