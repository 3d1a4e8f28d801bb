"""Exact top-k search by inner product, with bounds that rule out most vectors early.

Vectors go into blocks by descending length. The longest ones are searched first and give each query a
score to beat. The other blocks compare only the first directions of an SVD-rotated space
and bound the rest by Cauchy-Schwarz; only vectors that may still win are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK = 4096
QUERIES = 1024
BLOB, LONG = pa.binary(), pa.int64()
PACKED = pa.schema([("ids", BLOB), ("vectors", BLOB)])
HITS = pa.schema([("query_id", LONG), ("vec_id", LONG), ("score", LONG)])


def _pack(size: int):
    """Rows of ``size`` vectors each, in their order."""

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.concatenate(x).tobytes()], BLOB) for x in (ids, vectors)], schema=PACKED)

        for table in tables:
            for at in range(0, table.num_rows, size):
                part = table.slice(at, size)
                ids.append(part["id"].to_numpy())
                vectors.append(part["vector"].flatten().to_numpy())
                held += part.num_rows
                if held >= size:
                    yield flush()
                    ids, vectors, held = [], [], 0
        if held:
            yield flush()

    return run


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, rotation: np.ndarray, floor: np.ndarray) -> list[tuple[int, int, int]]:
    """Each query's ``k`` best vectors with at least its floor, and more on ties."""
    exact = np.float64 if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53 else object
    lengths, needed = np.linalg.norm(vectors.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    slack = 1e-6 * (1 + needed.max(initial=0) * lengths.max(initial=0))
    may = np.flatnonzero(lengths * needed.max(initial=0) + slack >= floor.min(initial=np.inf))
    if len(may) and np.isfinite(floor).all():
        first = max(1, queries.shape[1] // 4)
        q, v = queries @ rotation, vectors[may] @ rotation
        bound = q[:, :first] @ v[:, :first].T + np.linalg.norm(q[:, first:], axis=1)[:, None] * np.linalg.norm(v[:, first:], axis=1)
        may = may[(bound + slack >= floor[:, None]).any(0)]
    if not len(may):
        return []
    scores = queries.astype(exact) @ vectors[may].astype(exact).T
    out = []
    for row, query_id, least in zip(scores, query_ids.tolist(), floor, strict=True):
        good = np.flatnonzero((ids[may] != query_id) & (row >= least))
        good = good[np.lexsort((ids[may[good]], -row[good]))[:k]]
        out += [(query_id, int(ids[may[i]]), int(row[i])) for i in good]
    return out


def _search(k: int, rotation: np.ndarray):
    size = len(rotation)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row in table.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries, vectors = (np.frombuffer(row[c], np.int64).reshape(-1, size) for c in ("queries", "vectors"))
                floor = np.frombuffer(row["floor"]) if row.get("floor") else np.full(len(queries), -np.inf)
                found = best(queries, query_ids, vectors, ids, k, rotation, floor)
                yield pa.RecordBatch.from_arrays([pa.array(c, LONG) for c in (zip(*found, strict=True) if found else ([], [], []))], schema=HITS)

    return run


def _with_floor(k: int, rotation: np.ndarray):
    """Add to each block of queries what its ``k``-th best score among the longest vectors is."""
    size = len(rotation)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row in table.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries, vectors = (np.frombuffer(row[c], np.int64).reshape(-1, size) for c in ("queries", "vectors"))
                scores: dict[int, list[int]] = {}
                for query_id, _, score in best(queries, query_ids, vectors, ids, k, rotation, np.full(len(queries), -np.inf)):
                    scores.setdefault(query_id, []).append(score)
                floor = np.array([min(s) if len(s := scores.get(q, [])) >= k else -np.inf for q in query_ids.tolist()], float)
                yield pa.RecordBatch.from_pydict({"query_ids": [row["query_ids"]], "queries": [row["queries"]], "floor": [floor.tobytes()]})

    return run


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector", sample: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    ``vector_column`` holds whole numbers. Rows with a null id, and vectors that are null or hold
    nulls, take no part. Vectors of different lengths have no product, so each length is searched
    apart. Rows with the query's id aren't its candidates. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; ties go to the smaller id. The rotation comes from ``sample`` rows and only decides how soon a vector is ruled out.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    rows = vectors.where(F.col(id_column).isNotNull() & F.forall(vector, lambda x: x.isNotNull())).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<long>").alias("vector"), is_query.alias("query"))
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for found in rows.where(F.size("vector") > 0).select(F.size("vector").alias("size")).distinct().collect():
        out = out.union(_search_one_length(rows.where(F.size("vector") == found.size), k, sample))
    return out


def _search_one_length(rows: DataFrame, k: int, sample: int) -> DataFrame:
    hashed = rows.withColumn("hash", F.xxhash64("id", "vector"))
    chosen = hashed.select("id", "hash").orderBy("hash").limit(sample)  # sorting these spares sorting vectors
    some = hashed.join(chosen, ["id", "hash"], "left_semi").select("vector").limit(sample)
    _, _, axes = np.linalg.svd(np.array([r.vector for r in some.toLocalIterator()], float), full_matrices=True)
    rotation = axes.T
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    parts, query_parts = max(1, -(-total // BLOCK)), max(1, -(-asked // (16 * QUERIES)))
    ranked = rows.select("id", "vector", length.alias("length")).repartitionByRange(parts, F.desc("length")).sortWithinPartitions(F.desc("length"), "id")
    # Every part of the queries meets every part of the vectors in a task, so both are merged into full ones.
    blocks = ranked.select("id", "vector").coalesce(parts).mapInArrow(_pack(BLOCK), from_arrow_schema(PACKED))
    queries = rows.where("query").select("id", "vector").distinct().coalesce(query_parts).mapInArrow(_pack(QUERIES), from_arrow_schema(PACKED)).toDF("query_ids", "queries")
    longest = rows.orderBy(F.desc(length), "id").limit(BLOCK // 4).select("id", "vector").coalesce(1).mapInArrow(_pack(BLOCK), from_arrow_schema(PACKED))
    with_floor = queries.crossJoin(longest).mapInArrow(_with_floor(k, rotation), "query_ids binary, queries binary, floor binary")
    hits = with_floor.crossJoin(blocks).mapInArrow(_search(k, rotation), from_arrow_schema(HITS))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_vectors(spark, folder: str) -> DataFrame:
    """Which five vectors have the largest inner product with every fiftieth one?

    Components x are rounded down to whole 256ths, so scores are whole numbers.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return top_inner_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
