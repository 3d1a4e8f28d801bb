"""Token files: the ids of a run of documents as a wavelet matrix, one compressed file per shard.

The matrix keeps one plane of bits for each bit of an id. With counts of the ones before every
512th bit it gives any token, the occurrences of an id before a place, and the places of
an id, from the file alone. Documents keep their order: by id across all files.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from folioflow.llm import bpe
from folioflow.session import scratch_path

SHARD_TOKENS = 2_000_000
SHARD_BYTES = 8 << 20


class WaveletMatrix:
    """A sequence of numbers as bit-planes, the highest bit first."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int], before: list[np.ndarray]):
        self.size, self.planes, self.zeros, self.before = size, planes, zeros, before

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes, zeros, before = [], [], []
        for level in range(depth - 1, -1, -1):
            ones = (rest >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % 64 + 64)).view(np.uint64)
            counts = np.bitwise_count(packed).reshape(-1, 8).sum(1, dtype=np.uint32)
            planes.append(packed)
            before.append((np.cumsum(counts) - counts).astype(np.uint32))
            zeros.append(len(rest) - int(counts.sum()))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes, zeros, before)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        words, count = self.planes[level], self.before[level][at >> 9].astype(np.int64)
        first = at >> 9 << 3
        for k in range(8):
            count += np.where(first + k < at >> 6, np.bitwise_count(words[first + k]), 0)
        return count + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._ones_before(level, at)
            at, out = np.where(bit, zeros + ones, at - ones), out << 1 | bit
        return out

    def _range(self, number: int, end: int) -> tuple[int, int]:
        lo, hi = 0, end
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, np.array([lo, hi])).tolist()
            one = number >> (len(self.zeros) - 1 - level) & 1
            lo, hi = (zeros + ones[0], zeros + ones[1]) if one else (lo - ones[0], hi - ones[1])
        return lo, hi

    def count(self, number: int, end: int | None = None) -> int:
        """How often the number occurs before ``end``."""
        if number >> len(self.zeros):
            return 0
        lo, hi = self._range(number, self.size if end is None else end)
        return hi - lo

    def places(self, number: int) -> np.ndarray:
        """All places of the number, in order."""
        if number >> len(self.zeros):
            return np.empty(0, np.int64)
        at = np.arange(*self._range(number, self.size))
        for level in range(len(self.zeros) - 1, -1, -1):
            one = number >> (len(self.zeros) - 1 - level) & 1
            bits = self._bits(level)
            at = np.flatnonzero(bits)[at - self.zeros[level]] if one else np.flatnonzero(~bits)[at]
        return at

    def all(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        out = np.zeros(self.size, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits, above = self._bits(level), np.empty_like(out)
            above[~bits] = out[: self.zeros[level]]
            above[bits] = out[self.zeros[level] :] | (1 << (len(self.zeros) - 1 - level))
            out = above
        return out


def write_shard(uri: str, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """One file: document ids, their lengths in tokens, and the wavelet matrix of all tokens."""
    matrix = WaveletMatrix.build(ids)
    arrays = {"doc_id": np.array([d or 0 for d in doc_ids], np.int64), "no_id": np.array([d is None for d in doc_ids], bool),
              "length": np.array(lengths, np.int64), "size": np.array(matrix.size), "zeros": np.array(matrix.zeros),
              "planes": np.array(matrix.planes), "before": np.array(matrix.before)}
    held = io.BytesIO()
    np.savez(held, **arrays)
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(path) as f:
        f.write(held.getbuffer())


def read_shard(uri: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, their lengths, and the matrix of a file that ``write_shard`` made."""
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as f, np.load(io.BytesIO(f.read())) as held:
        ids = [None if no else int(d) for d, no in zip(held["doc_id"], held["no_id"], strict=True)]
        return ids, held["length"], WaveletMatrix(int(held["size"]), list(held["planes"]), held["zeros"].tolist(), list(held["before"]))


class LibraryEncoder(bpe.Encoder):
    """Encodes the chunks that are new with the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.sizes = np.zeros(self.library.get_vocab_size(), np.int64)
        for text, number in self.library.get_vocab().items():
            self.sizes[number] = len(text)  # one character for each byte
        self.known = bpe.Chunks()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge_all(self, chunks: list[str]) -> list[bytes]:
        """Chunks that begin with a space go together, as no token reaches across."""
        together = [c for c in chunks if c[:1] == " " and len(c) < 200 and c[-1] not in bpe.SPACES and "<" not in c]
        ids = np.concatenate([np.empty(0, np.int32), *self._ids(["".join(together[i : i + 50]) for i in range(0, len(together), 50)])])
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, together)), np.int64, len(together)))
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()]
        flat = ids.tobytes()
        out = {c: flat[a:b] for c, a, b in zip(together, cuts, cuts[1:], strict=False)}
        alone = list({c for c in chunks if c not in out})
        out.update((c, i.tobytes()) for c, i in zip(alone, self._ids(alone), strict=True))
        return [out[c] for c in chunks]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> LibraryEncoder:
    """One encoder for all tasks of a worker, so that later ones know the chunks of earlier ones."""
    return LibraryEncoder(path)


FILES = pa.schema([("path", pa.string()), ("partition", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64())])
TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the tokens of all documents, in order of their ids, to files in ``folder``.

    Returns the list of files, which is in the folder too: ``path``, its first token's
    ``start`` among all tokens, and ``n_tokens``. ``end_id`` closes each document. A null text
    has only that; documents without an id come first. A task that runs again writes files of other names, and only those of the
    run that succeeded are in the list.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange(
        max(1, -(-size // SHARD_BYTES)), "doc_id").sortWithinPartitions("doc_id", "text")

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, partition, number = shared_encoder(tokenizer or bpe.tokenizer_path()), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []

        def flush() -> pa.RecordBatch:
            path = f"{folder}/tokens/{partition:06d}-{number:04d}-{uuid.uuid4().hex}.wm"
            ids = np.concatenate(held)
            write_shard(path, doc_ids, [len(x) for x in held], ids)
            return pa.RecordBatch.from_pydict({"path": [path], "partition": [partition], "number": [number], "n_tokens": [len(ids)]}, schema=FILES)

        total, end = 0, np.array([end_id], np.int32)
        for table in tables:
            names = iter(table["doc_id"].to_pylist())
            for texts in bpe.batches([t or "" for t in table["text"].to_pylist()]):
                for ids in encoder.encode(texts):
                    held.append(np.concatenate([ids, end]))
                    doc_ids.append(next(names))
                    total += len(held[-1])
                    if total >= SHARD_TOKENS:
                        yield flush()
                        held, doc_ids, total, number = [], [], 0, number + 1
        if held:
            yield flush()

    ordered.mapInArrow(run, from_arrow_schema(FILES)).write.parquet(f"{folder}/list")
    order = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = docs.sparkSession.read.schema(from_arrow_schema(FILES)).parquet(f"{folder}/list")
    return files.select("path", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """For each document its first token's place among all, its number of tokens and their crc32."""

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for path, start in zip(table["path"].to_pylist(), table["start"].to_pylist(), strict=True):
                doc_ids, lengths, matrix = read_shard(path)
                ids = matrix.all().astype("<u4")
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, start + ends - lengths, lengths, checks)], schema=TOKENS)

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path").mapInArrow(run, from_arrow_schema(TOKENS))


def documents_in_token_files(spark, folder: str) -> DataFrame:
    """Where does each document stand in the token files, and what do they hold for it?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, scratch_path(spark, "token-files")))
