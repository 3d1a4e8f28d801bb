"""Near-duplicate vectors by cosine, with products of int8 tiles that can't miss a pair.

Vectors of a label are dealt into tiles, and each pair of tiles is one small task. Vectors are
rounded to 8 bits for it, and each keeps the length of its rounding error. That bounds the error of every
product, so only pairs that may reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from folioflow.llm.components import connected_components

TILE = 2048
BLOB, LONG = pa.binary(), pa.int64()
TILES = pa.schema([("part", LONG), ("tile", LONG), ("tiles", LONG), ("size", LONG), ("ids", BLOB), ("copies", BLOB), ("vectors", BLOB)])
LINKS = pa.schema([("id", LONG), ("links", LONG), ("root", LONG)])


def possible_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors whose product may be ``least`` or more, from their int8 forms."""

    def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        scale = np.abs(x).max(1, keepdims=True) / 127
        whole = np.rint(x / scale).astype(np.int8)
        near = whole * scale
        return whole, scale[:, 0], np.linalg.norm(x - near, axis=1), np.linalg.norm(near, axis=1)

    (qa, sa, ea, na), (qb, sb, eb, nb) = rounded(a), rounded(b)
    product = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, a.shape[1], 1024):  # whole numbers below 2**24, so float32 is exact
        product += qa[:, at : at + 1024].astype(np.float32) @ qb[:, at : at + 1024].astype(np.float32).T
    product *= sa[:, None].astype(np.float32)
    product *= sb.astype(np.float32)
    bound = ea[:, None] * (nb + eb) + na[:, None] * eb
    return np.nonzero(product + bound.astype(np.float32) >= least - 1e-5)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member of each one's component."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _pack(table: pa.Table) -> pa.Table:
    """One row with all vectors of a tile."""
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)[order]
    row = [table[c][0].as_py() for c in ("part", "tile", "tiles", "size")]
    row += [table[c].to_numpy()[order].tobytes() for c in ("id", "copies")] + [vectors.astype(np.float64).tobytes()]
    return pa.table([[x] for x in row], schema=TILES)


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["tile"])
        ids, copies = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows]) for c in ("ids", "copies"))
        tiles = [np.frombuffer(r["vectors"]).reshape(-1, r["size"]) for r in rows]
        tiles = [t / np.linalg.norm(t / (m := np.abs(t).max(1, keepdims=True)), axis=1, keepdims=True) / m for t in tiles]
        i, j = possible_pairs(tiles[0], tiles[-1], least)
        if len(tiles) == 1:
            i, j = i[i < j], j[i < j]
        good = [np.einsum("ij,ij->i", tiles[0][i[k : k + 100_000]], tiles[-1][j[k : k + 100_000]]) >= least for k in range(0, len(i), 100_000)]
        good = np.concatenate(good) if good else np.empty(0, bool)
        i, j = i[good], j[good] + (len(tiles[0]) if len(tiles) > 1 else 0)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(links)
        return pa.table([ids[some], links[some].astype(np.int64), ids[_roots(len(ids), i, j)[some]]], schema=LINKS)

    return run


def link_near_vectors(vectors: DataFrame, least: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Returns for each row its id, ``n_links`` (other rows linked with it), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own). Rows without
    a label, and vectors that are null, zero, or hold null or non-finite components, link
    with nothing; vectors of different lengths don't link. Equal vectors are compared once.
    """
    vector = F.col(vector_column)
    good = F.col(label_column).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    key = F.when(good, F.struct(F.col(label_column).alias("label"), F.transform(vector, lambda x: x + F.lit(0).cast("float")).alias("vector")))
    rows = vectors.select(F.col(id_column).alias("id"), key.alias("key"))
    classes = rows.where(F.col("key").isNotNull() & F.col("id").isNotNull()).groupBy("key").agg(F.min("id").cast("long").alias("id"), F.count("*").alias("copies"))
    own = classes.select("id", "copies", F.col("key.vector").alias("vector"), F.size("key.vector").cast("long").alias("size"),
                         F.xxhash64("key.label", F.size("key.vector")).alias("part"))
    counts = own.groupBy("part").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = own.join(counts, "part").withColumn("tile", F.pmod(F.xxhash64("vector"), "tiles"))
    tiles = dealt.groupBy("part", "tile").applyInArrow(_pack, from_arrow_schema(TILES))
    pairs = tiles.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    pairs = pairs.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    links = pairs.groupBy("part", "low", "high").applyInArrow(_compare(least), from_arrow_schema(LINKS))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    out = rows.join(found, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_vectors(spark, folder: str) -> DataFrame:
    """Which vectors of a label are nearly the same, and which one of each group stays?"""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
