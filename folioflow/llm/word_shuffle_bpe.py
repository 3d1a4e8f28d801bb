"""Byte-level BPE of a whole corpus that encodes each distinct word once.

1. Texts are split into words. A block of texts becomes the list of its distinct words and the place of each in the
   block's running text, as a number in that list. The places fill several rows, so that they are never all unpacked.
2. The words of all blocks are shuffled so that equal ones stand together, and each is encoded once.
3. The ids go back to their blocks, where the places put them together again.

A very common word costs one row for each block, not one for each time it is used.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from folioflow.session import scratch_path

#: How the vocabulary's texts were split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 64_000_000
TEXTS = 1000  # texts that are decoded before they are handed on
PART = 1 << 20  # places of words that are handled at once, about
BLOB, LONG = pa.large_binary(), pa.int64()
BLOCKS = pa.schema([("block", LONG), ("ids", pa.list_(LONG)), ("counts", pa.list_(LONG)), ("places", pa.binary()), ("words", pa.list_(pa.string()))])
CODES = pa.schema([("block", LONG), ("numbers", pa.binary()), ("sizes", pa.binary()), ("codes", pa.binary())])
TOKENS = pa.schema([("id", LONG), ("n_tokens", LONG), ("tokens", pa.binary())])


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file of token ranks in the folder that TOKENIZER_DIR names, on this machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token, which is its id too: one token in base64 and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def _word_encoder(path: str) -> Callable[[str], list[int]]:
    import tiktoken

    whole = r"(?s:.+)"  # words come here one by one and are never split again
    return tiktoken.Encoding("words", pat_str=whole, mergeable_ranks=load_ranks(path), special_tokens={}).encode_ordinary


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _pack(places: np.ndarray) -> bytes:
    """Numbers as four rows of bytes, compressed. Common words have small numbers, so the high bytes hold little."""
    rows = np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(rows, codec="zstd", asbytes=True)


def _unpack(packed: pa.Buffer, size: int) -> np.ndarray:
    rows = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _split_into_blocks(block_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    split = regex.compile(SPLIT)

    def numbers_of(text: str, numbers: _Numbers) -> Iterator[np.ndarray]:
        if len(text) < 1 << 20:
            found = split.findall(text)
            yield np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found))
            return
        words = (match.group() for match in split.finditer(text))  # a long text's words are never all held
        while len(part := np.fromiter(map(numbers.__getitem__, islice(words, 1 << 18)), np.uint32)):
            yield part

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, made = TaskContext.get().partitionId(), 0
        ids, counts, places, parts, numbers, size, held = [], [], [], [], _Numbers(), 0, 0

        def part() -> None:
            parts.append((ids.copy(), counts.copy(), np.concatenate([*places, np.empty(0, np.uint32)])))
            for column in (ids, counts, places):
                column.clear()

        def rows() -> Iterator[pa.RecordBatch]:
            """The parts of a block, the last with the words of all of them."""
            part()
            used = np.zeros(len(numbers), np.int64)
            for _, _, order in parts:
                used += np.bincount(order, minlength=len(numbers))
            common = np.argsort(-used, kind="stable")
            rank = np.empty(len(common), np.uint32)
            rank[common] = np.arange(len(common))
            none = pa.array([], pa.string())
            parts.reverse()
            while parts:
                own_ids, own_counts, order = parts.pop()
                words = none if parts else pa.array(numbers, pa.string()).take(pa.array(common))
                values = ([(task << 32) + made], [own_ids], [own_counts], [_pack(rank[order])], [words])
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, BLOCKS, strict=True)], schema=BLOCKS)

        for table in tables:
            for number, value in zip(table["id"].to_pylist(), table["text"], strict=True):
                text = value.as_py() or ""
                found = list(numbers_of(text, numbers))
                ids.append(number)
                counts.append(sum(map(len, found)))
                places += found
                size, held = size + len(text), held + counts[-1]
                if size >= block_size:
                    yield from rows()
                    numbers, size, held, made = _Numbers(), 0, 0, made + 1
                elif held >= PART:
                    part()
                    held = 0
        if ids or parts:
            yield from rows()

    return run


def _joined(pieces: pa.LargeBinaryArray, places: np.ndarray) -> bytes:
    """The bytes of the pieces at some places, one after another."""
    found = pieces.take(pa.array(places))
    _, ends, data = found.buffers()
    size = int(np.frombuffer(ends, np.int64)[len(places)]) if len(places) else 0
    return data[:size].to_pybytes() if size else b""


def _encode_words(path: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Equal words follow one another here, so that each batch of rows meets a word once.

    What goes back to one block is packed into one row: the words' numbers, their sizes in tokens, and the tokens.
    """

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(path or rank_file())
        for table in tables:
            words = table["word"].dictionary_encode()
            found = [np.array(encode(word), "<u4") for word in words.dictionary.to_pylist()]
            codes, sizes = pa.array([x.tobytes() for x in found], BLOB), np.array([len(x) for x in found], "<u4")
            at, blocks, numbers = words.indices.to_numpy(), table["block"].to_numpy(), table["number"].to_numpy().astype("<u4")
            order = np.argsort(blocks, kind="stable")
            rows = [(int(blocks[own[0]]), numbers[own].tobytes(), sizes[at[own]].tobytes(), _joined(codes, at[own]))
                    for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(own)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(CODES)], schema=CODES)

    return run


def _put_together(blocks: pa.Table, codes: pa.Table) -> pa.Table:
    """The token ids of each document of a block, from the places of its words."""
    numbers, sizes, tokens = (b"".join(codes[c].to_pylist()) for c in ("numbers", "sizes", "codes"))
    ends = 4 * np.cumsum(np.frombuffer(b"\0\0\0\0" + sizes, "<u4"), dtype=np.int64)
    code = pa.LargeBinaryArray.from_buffers(BLOB, len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(tokens)])
    row_of = np.argsort(np.frombuffer(numbers, "<u4"))
    out = []
    for ids, counts, places in zip(*(blocks[c] for c in ("ids", "counts", "places")), strict=True):
        counts = np.array(counts.as_py(), np.int64)
        order, ends = row_of[_unpack(places.as_buffer(), int(counts.sum()))], np.cumsum(counts)
        found = [_joined(code, order[start:end]) for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
        values = (ids.as_py(), [len(x) // 4 for x in found], found)
        out.append(pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, TOKENS, strict=True)], schema=TOKENS))
    return pa.Table.from_batches(out, TOKENS)


def _written_by_block(blocks: DataFrame) -> DataFrame:
    """Write the blocks in buckets, so that the ids come to them and they need no shuffle of their own."""
    spark, name = blocks.sparkSession, f"words_{uuid.uuid4().hex}"
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", scratch_path(spark, "words")).saveAsTable(name)
    written = spark.table(name)
    written.schema  # resolved now; the files stay when their name goes
    spark.sql(f"DROP TABLE {name}")
    return written


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str | None = None, block_size: int = BLOCK) -> DataFrame:
    """The token ids of every text: ``id``, ``n_tokens`` and ``tokens``, the ids as little-endian 32-bit numbers.

    There is a row for each row of ``docs``, repeated ids and null ones included. Null and empty texts have no tokens.
    No special token is added or recognised. ``ranks`` is the path of a rank file that every worker has; by default that
    of 50,256 tokens in TOKENIZER_DIR. A block holds about ``block_size`` characters, or one longer text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    blocks = _written_by_block(texts.mapInArrow(_split_into_blocks(block_size), from_arrow_schema(BLOCKS)))
    words = blocks.select("block", F.posexplode("words").alias("number", "word"))
    codes = words.repartition("word").sortWithinPartitions("word").mapInArrow(_encode_words(ranks), from_arrow_schema(CODES))
    running = blocks.select("block", "ids", "counts", "places")
    return running.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(_put_together, from_arrow_schema(TOKENS))


def _decode(path: str | None, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(path or rank_file())
        by_id = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            by_id[rank] = token
        pieces = pa.array(by_id, BLOB)
        for table in (t.slice(at, TEXTS) for t in tables for at in range(0, max(1, t.num_rows), TEXTS)):
            texts = [_joined(pieces, np.frombuffer(tokens.as_buffer() or b"", "<u4")) for tokens in table["tokens"]]
            yield pa.RecordBatch.from_arrays([*(table[c] for c in kept), pa.array(texts, pa.binary())], names=[*kept, "decoded"])

    return run


def decode_documents(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for.

    Ids are joined with the table of token bytes, which has the size of the vocabulary, so every task holds it.
    Null ids give no bytes, and an id that the table lacks is an error.
    """
    kept = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([*(tokens.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])
    return tokens.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(_decode(ranks, kept), schema)


def documents_by_distinct_words(spark, folder: str) -> DataFrame:
    """How many tokens has each document, and do they give back its bytes? Digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = decode_documents(encode_documents(docs))
    return out.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
