"""Mix a corpus to target shares of its domains, when each document only probably belongs to one.

A classifier learned from a labelled table gives each document a distribution over the domains. Projected
gradient steps then fit a rate for every document, zero or more, so that the expected tokens
of each domain meet their target. Rates start at one and change no more than that takes.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.llm import hashing
from folioflow.session import scratch_path

#: Letters in lower case, everything else a space; bytes of other scripts count as letters.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class DomainClassifier:
    """Softmax regression on telling words that a text has and on the shares of its pairs of bytes.

    ``shares`` has how common each domain is, since the labelled texts may have as many of each.
    """

    def __init__(self, texts: list[bytes], labels: list[str], shares: dict[str, float], most_words: int = 100, most_pairs: int = 300):
        self.domains = sorted(set(labels))
        words, pairs = [], np.zeros(1 << 16)
        for text in texts:
            own, shares_of_pairs = self._parts(text)
            words.append(own)
            pairs += shares_of_pairs
        self.words = self._telling_words(words, np.array(labels), most_words)
        self.pairs = np.argsort(-pairs, kind="stable")[:most_pairs]
        x = np.array([self._row(*self._parts(t)) for t in texts]).reshape(len(texts), 1 + len(self.words) + len(self.pairs))
        self.weights = self._fit(x, np.array([self.domains.index(k) for k in labels], np.int64))
        if self.domains:
            self.weights[0] += np.log([shares[d] for d in self.domains])

    def _telling_words(self, found: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
        """Words whose share of documents differs most between a domain and the others, for their frequency."""
        if not found:
            return np.empty(0, np.uint64)
        words, of, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        owner, best = np.repeat(labels, [len(w) for w in found]), np.zeros(len(words))
        for domain in self.domains:
            within = np.bincount(of[owner == domain], minlength=len(words))
            size = (labels == domain).sum()
            differ = within / size - (n - within) / max(1, len(labels) - size)
            best = np.maximum(best, np.where(n >= 5, np.abs(differ) / np.sqrt(n), 0))
        return np.sort(words[np.argsort(-best, kind="stable")[:most]])

    @staticmethod
    def _parts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        buf = np.frombuffer(text, np.uint8)
        pairs = np.bincount(buf[:-1].astype(np.int64) << 8 | buf[1:], minlength=1 << 16) if len(buf) > 1 else np.zeros(1 << 16)
        letters = _LETTERS[buf]
        return np.unique(hashing.word_hashes(letters, *hashing.word_spans(letters))), pairs / max(1, len(buf) - 1)

    def _row(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return np.concatenate([[1.0], np.isin(self.words, words), 3 * np.sqrt(pairs[self.pairs])])

    def _fit(self, x: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.05) -> np.ndarray:
        """Adam on all rows, each domain with the same weight in sum."""
        w = np.zeros((x.shape[1], len(self.domains)))
        m, v = np.zeros_like(w), np.zeros_like(w)
        share = 1 / np.bincount(labels, minlength=len(self.domains))[labels] / max(1, len(self.domains)) if len(labels) else labels
        for step in range(1, steps + 1 if len(labels) else 1):
            p = self._softmax(x @ w)
            p[np.arange(len(labels)), labels] -= 1
            g = x.T @ (p * share[:, None]) + 3e-5 * w
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return w

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        p = np.exp(scores - scores.max(-1, keepdims=True))
        return p / p.sum(-1, keepdims=True)

    def posteriors(self, text: bytes) -> np.ndarray:
        return self._softmax(self._row(*self._parts(text)) @ self.weights)


def train_domains(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", per_domain: int = 800) -> DomainClassifier:
    """Learn from at most ``per_domain`` labelled documents of each domain, each with its whole text.

    ``labels`` has the id and ``domain``; rows with a null in either are left out.
    """
    shares = {r.domain: r["count"] for r in labels.where(F.col("domain").isNotNull()).groupBy("domain").count().collect()}
    order = Window.partitionBy("domain").orderBy(F.xxhash64(id_column), id_column)
    few = labels.where(F.col("domain").isNotNull() & F.col(id_column).isNotNull()).withColumn("_rank", F.row_number().over(order))
    few = few.where(F.col("_rank") <= per_domain).select(id_column, "domain")
    rows = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("text")).join(F.broadcast(few), id_column)
    found = sorted((r.domain, r.text) for r in rows.toLocalIterator())
    return DomainClassifier([t.encode() for _, t in found], [d for d, _ in found], shares)


def rates(posteriors: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """The rate of each document after some projected gradient steps from one."""
    out = np.ones(len(posteriors))
    for step in steps:
        np.maximum(0, out - posteriors @ step, out=out)
    return out


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_rates(known: DataFrame, targets: np.ndarray, limited: np.ndarray | None = None, most_steps: int = 40, tolerance: float = 5e-3) -> list[np.ndarray]:
    """The gradient steps that bring the expected tokens of the domains to their target shares.

    ``known`` has ``n_tokens`` and ``posteriors``. Each step sums over all documents where they are, and only
    a number for each domain and pair of domains comes back. The total is the largest that needs no domain twice. Where ``limited``
    is true, the share is an upper limit: such a domain has no say in the total and is never filled up.
    Steps are scaled by how much the domains overlap, and end when each is within ``tolerance`` of its own
    target (a domain without one: of the total). If they run out before, a warning tells the shares reached.
    """

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each domain, and those that each pair of domains shares in documents with a rate."""
        def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((1 + len(targets), len(targets)))
            for table in tables:
                p, n = _array(table["posteriors"]), table["n_tokens"].to_numpy()
                rate = rates(p, steps)
                out[0] += (rate * n) @ p
                out[1:] += (p * (n * (rate > 0))[:, None]).T @ p
            yield pa.RecordBatch.from_arrays([pa.array(range(out.size), pa.int32()), pa.array(out.ravel())], names=["place", "tokens"])

        sums = known.select("n_tokens", "posteriors").mapInArrow(run, "place int, tokens double").groupBy("place").agg(F.sum("tokens").alias("tokens"))
        out = np.zeros((1 + len(targets)) * len(targets))
        for row in sums.collect():  # a row for each domain and pair of domains
            out[row.place] = row.tokens
        out = out.reshape(-1, len(targets))
        return out[0], out[1:]

    (have, shared), limited = totals([]), np.zeros(len(targets), bool) if limited is None else limited
    filled = ~limited & (targets > 0)
    if not have.sum() or not filled.any():
        return []
    shares = targets / targets.sum()
    size = (have[filled] / shares[filled]).min()

    def excess(now: np.ndarray) -> np.ndarray:
        return np.where(limited, np.maximum(0, now - shares * now.sum()), now - shares * size)

    steps, now, over = [], have, excess(have)
    allowed = tolerance * size * np.where(shares > 0, shares, 1)
    while (np.abs(over) > allowed).any():
        if len(steps) == most_steps:
            warnings.warn(f"shares {(now / now.sum()).round(4).tolist()} instead of {shares.round(4).tolist()} after {most_steps} steps", stacklevel=2)
            break
        moved, step = np.flatnonzero(~limited | (over > 0)), np.zeros(len(targets))
        step[moved] = np.linalg.solve(shared[np.ix_(moved, moved)] + 1e-9 * have.sum() * np.eye(len(moved)), over[moved])
        steps.append(step)
        now, shared = totals(steps)
        over = excess(now)
    return steps


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text", whole: float = 0.1,
                   limited: frozenset[str] = frozenset()) -> DataFrame:
    """Add ``n_tokens`` (words), ``posteriors`` by domain, ``rate`` and ``copies`` to every document.

    ``targets`` has the share of each domain in the mix; domains that it lacks get none. For those
    in ``limited`` it is the most they may have; if no other domain is known, all rates are one. ``copies`` is the rate
    rounded up or down by a hash of the document, so that it is met on average; a rate within
    ``whole`` of a whole number is taken as that number. A null or empty text has no
    tokens and the posteriors of an empty text. Columns with the new names are replaced.
    """
    model = train_domains(docs, labels, id_column, text_column)
    kept = [c for c in docs.columns if c not in ("n_tokens", "posteriors", "rate", "copies")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    if not model.domains:
        return docs.select("*", F.lit(0).cast("long").alias("n_tokens"), F.create_map().cast("map<string,double>").alias("posteriors"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))

    def classify(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            texts = [(t.as_py() or "").encode() for t in table["text"]]
            words = [len(hashing.word_spans(np.frombuffer(t, np.uint8))[0]) for t in texts]
            yield pa.RecordBatch.from_arrays([table["key"], pa.array(words, pa.int64()), pa.array([model.posteriors(t) for t in texts], pa.list_(pa.float64()))], names=["key", "n_tokens", "posteriors"])

    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    path = scratch_path(docs.sparkSession, "domains")
    keyed = docs.select(F.xxhash64(key).alias("key"), F.col(text_column).alias("text"))
    keyed.mapInArrow(classify, "key long, n_tokens long, posteriors array<double>").write.parquet(path)
    known = docs.sparkSession.read.schema("key long, n_tokens long, posteriors array<double>").parquet(path)
    steps = fit_rates(known, np.array([targets.get(d, 0.0) for d in model.domains]), np.array([d in limited for d in model.domains]))

    @F.pandas_udf("double")
    def rate_of(posteriors):
        return posteriors.map(lambda p: float(rates(np.array([p]), steps)[0]))

    near = F.abs(F.col("rate") - F.round("rate")) <= whole
    chance = F.pmod(F.xxhash64(F.lit("copies"), "key"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + chance)).cast("int")
    rated = known.dropDuplicates(["key"]).withColumn("rate", rate_of("posteriors")).withColumn("copies", copies)
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), "posteriors").alias("posteriors")
    own = "key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return docs.withColumn(own, F.xxhash64(key)).join(rated.withColumnRenamed("key", own), own).select(*(F.col(f"`{c}`") for c in kept), "n_tokens", named, "rate", "copies")


#: Shares of the mix that training gets: nearly all clean text, a little of poor quality. Domains are only
#: probable, so a share of zero would also cost clean documents that look a little toxic.
TARGETS = {"clean": 0.96, "poor": 0.03, "toxic": 0.01}
#: Text that no training needs: its shares are upper limits, and clean text isn't left out to reach them.
LIMITED = frozenset({"poor", "toxic"})


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, clean or poor; null if that isn't labelled."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark, folder: str) -> DataFrame:
    """How often should training see each document, so that the domains get their shares?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return mix_to_targets(docs, quality_domains(spark.read.parquet(f"{folder}/labels.parquet")), TARGETS, limited=LIMITED).drop("text")
