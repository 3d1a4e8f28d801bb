"""The language of a text, from a bidirectional gated recurrent network over its bytes.

The network reads windows of a text in both directions, gives every byte a distribution over the languages,
and a document the mean of all its bytes. It is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 64
UNKNOWN = "und"
MOST_PASSES = 30  # over few texts; more would learn wrong labels by heart
_LETTER = regex.compile(r"\p{L}")


def windows(text: bytes) -> np.ndarray:
    """The text in rows of WINDOW bytes; the last one is filled with zeros."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


class Direction:
    """A layer of gated recurrent units. Its input is a byte, so input weights are a table."""

    def __init__(self, size: int, random: np.random.Generator):
        self.size = size
        self.input = (random.standard_normal((256, 3 * size)) * 0.3).astype(np.float32)
        self.state = (random.standard_normal((size, 3 * size)) / np.sqrt(size)).astype(np.float32)

    def run(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each step, for ``steps`` of shape (time, rows); what training needs, if asked."""
        n, h = self.size, np.zeros((steps.shape[1], self.size), np.float32)
        out, kept = np.empty((*steps.shape, n), np.float32), []
        gates, change = self.state[:, : 2 * n].copy(), self.state[:, 2 * n :].copy()
        to_gates, to_change = self.input[:, : 2 * n].copy(), self.input[:, 2 * n :].copy()
        for t, byte in enumerate(steps):
            g = h @ gates
            g += to_gates.take(byte, 0)
            np.tanh(g, out=g)  # the logistic function of twice the sum
            g *= 0.5
            g += 0.5
            u = h @ change
            c = np.tanh(to_change.take(byte, 0) + g[:, n:] * u)
            if keep:
                kept.append((h, g, u, c))
            h = c + g[:, :n] * (h - c)
            out[t] = h
        return out, kept

    def gradients(self, steps: np.ndarray, kept: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, from the gradients of all states."""
        n, d_input, d_state = self.size, np.zeros_like(self.input), np.zeros_like(self.state)
        d_h = np.zeros_like(above[0])
        for t in range(len(steps) - 1, -1, -1):
            h, g, u, c = kept[t]
            d_h = d_h + above[t]
            z, r = g[:, :n], g[:, n:]
            d_c = d_h * (1 - z) * (1 - c * c)
            d_u = d_c * r
            d_g = np.concatenate([d_h * (h - c), d_c * u], 1) * 2 * g * (1 - g)
            d = np.concatenate([d_g, d_c], 1)
            np.add.at(d_input, steps[t], d)
            d_state += h.T @ np.concatenate([d_g, d_u], 1)
            d_h = d_h * z + d_g @ self.state[:, : 2 * n].T + d_u @ self.state[:, 2 * n :].T
        return [d_input, d_state]


class LanguageNetwork:
    """Labels every byte of a text with a distribution over ``languages``."""

    def __init__(self, languages: list[str], size: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(size, random), Direction(size, random)
        self.out = np.zeros((2 * size + 1, len(languages)), np.float32)

    def _weights(self) -> list[np.ndarray]:
        return [self.forward.input, self.forward.state, self.backward.input, self.backward.state, self.out]

    def _label(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = self.forward.size
        scores = a @ self.out[:n] + b @ self.out[n:-1] + self.out[-1]
        np.exp(scores - scores.max(-1, keepdims=True), out=scores)
        return scores / scores.sum(-1, keepdims=True)

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of shape (time, rows, languages) for windows of bytes."""
        steps = np.ascontiguousarray(rows.T)
        return self._label(self.forward.run(steps)[0], self.backward.run(steps[::-1])[0][::-1])

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, seed: int = 7) -> None:
        """Adam on the cross-entropy of every byte that isn't filling."""
        random, moments, step = np.random.default_rng(seed), [[np.zeros_like(w), np.zeros_like(w)] for w in self._weights()], 0
        total = epochs * -(-len(rows) // batch)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                steps = np.ascontiguousarray(rows[pick].T)
                a, kept_a = self.forward.run(steps, True)
                b, kept_b = self.backward.run(steps[::-1], True)
                d = self._label(a, b[::-1])
                d[:, np.arange(len(pick)), labels[pick]] -= 1
                d *= (steps != 0)[:, :, None] / np.float32(max(1, np.count_nonzero(steps)))
                n, flat = self.forward.size, d.reshape(-1, d.shape[-1])
                states = np.concatenate([a, b[::-1], np.ones_like(a[:, :, :1])], 2).reshape(len(flat), -1)
                found = [*self.forward.gradients(steps, kept_a, d @ self.out[:n].T),
                         *self.backward.gradients(steps[::-1], kept_b, (d @ self.out[n:-1].T)[::-1]), states.T @ flat]
                step += 1
                for w, g, m in zip(self._weights(), found, moments, strict=True):
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.01 * (g * g - m[1])
                    w -= rate * (1 - step / (total + 1)) * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[bytes], most: int = 4096) -> np.ndarray:
        """The mean distribution over the bytes of each text, a bounded number of windows at a time."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), -(-sizes // WINDOW))
        rows = np.concatenate([windows(t) for t in texts]) if len(texts) else np.empty((0, WINDOW), np.uint8)
        filled = np.minimum(WINDOW, sizes[owner] - WINDOW * (np.arange(len(owner)) - np.searchsorted(owner, owner)))
        for at in range(0, len(rows), most):
            shown = np.arange(WINDOW)[:, None] < filled[at : at + most]
            np.add.at(sums, owner[at : at + most], np.einsum("trl,tr->rl", self.label(rows[at : at + most]), shown.astype(np.float32)))
        return sums / np.maximum(1, sizes)[:, None]


def sample_texts(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 300) -> DataFrame:
    """At most ``per_language`` distinct texts of each language, whole, those with the least hash.

    Hashes are ranked first, so that only the chosen texts travel. Copies of a text count once.
    """
    texts = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(language_column).alias("language"), F.xxhash64(text_column).alias("_order"), F.col(text_column).alias("text"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("_order"))
    last = (texts.select("language", "_order").distinct().withColumn("_rank", rank).where(F.col("_rank") <= per_language)
            .groupBy("language").agg(F.max("_order").alias("_last")))
    chosen = texts.join(last, "language").where(F.col("_order") <= F.col("_last"))
    return chosen.groupBy("language", "_order").agg(F.min("text").alias("text")).select("language", "text")


def train_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 300,
                    least_windows: int = 100_000) -> LanguageNetwork:
    """Train on at most ``per_language`` distinct whole texts of each language.

    They are gone through as often as it takes to see ``least_windows`` windows, at least twice and at most MOST_PASSES times.
    """
    few = sample_texts(labelled, text_column, language_column, per_language)
    rows = sorted((r.language, r.text.encode()) for r in few.toLocalIterator())
    network = LanguageNetwork(sorted({language for language, _ in rows}) or [UNKNOWN])
    if len(network.languages) > 1:
        cut = [windows(text) for _, text in rows]
        labels = np.repeat([network.languages.index(language) for language, _ in rows], [len(w) for w in cut])
        network.train(np.concatenate(cut), labels, epochs=min(MOST_PASSES, max(2, -(-least_windows // len(labels)))))
    return network


def add_language(docs: DataFrame, network: LanguageNetwork, text_column: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most probable language of every whole text and its probability.

    A text that is null or has no letter gets ``und`` and the score 0.
    Columns of ``docs`` with the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in (name, score)]

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at in range(0, table.num_rows, 256):
                part = table.slice(at, 256)
                texts = part[text_column].to_pylist()
                known = [bool(t and _LETTER.search(t)) for t in texts]
                share = network.predict([t.encode() if k else b"" for t, k in zip(texts, known, strict=True)])
                best = share.argmax(1)
                names = [network.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known, strict=True)]
                scores = np.where(known, np.clip(share.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, name, score])

    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StringType()), T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(run, schema)


def is_held_out(id_column: str = "doc_id"):
    """A quarter of all documents, by the crc32 of their id, never takes part in training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """Which language is each document in? Trained on three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = train_languages(docs.where(~is_held_out()).select("text", "lang"))
    found = add_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
