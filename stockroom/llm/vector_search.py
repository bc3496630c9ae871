"""Nearest neighbours by cosine from one-bit codes of randomly rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import read, stage

BLOCK_ROWS = 8192
SEED = 11
# Vectors of fewer dimensions get codes of this many bits. Short codes have wide error bounds, which most vectors would pass.
LEAST_BITS = 512


def rotation(size: int, seed: int = SEED) -> np.ndarray:
    """A random rotation of vectors with ``size`` components, filled up with zeros to the length of their codes."""
    bits = max(LEAST_BITS, size)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its own code.

    The code stands for the corner of the unit cube whose signs it holds. The inner product corrects estimates made
    with that corner in the vector's place.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def corners(codes: np.ndarray, size: int) -> np.ndarray:
    """The signs that packed codes of vectors with ``size`` components hold, as 1 and -1."""
    return np.unpackbits(codes, axis=1, count=max(LEAST_BITS, size)).astype(np.float32) * 2 - 1


def estimate(queries: np.ndarray, signs: np.ndarray, alignment: np.ndarray, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of unit ``queries`` with coded vectors, and each vector's error bound.

    The part of a vector that its code misses is random to any query, so the error of the corrected estimate shrinks
    with the root of the number of bits; ``deviations`` standard deviations of it are the bound.
    """
    bits = signs.shape[1]
    turned = (queries @ rotation(queries.shape[1]).T).astype(np.float32)
    cosines = turned @ signs.T / np.float32(np.sqrt(bits)) / alignment.astype(np.float32)
    missed = np.sqrt(np.maximum(1 - alignment**2, 0)) / alignment
    return cosines, deviations * missed / np.sqrt(bits - 1)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row per usable vector: ``id``, ``size``, ``vector`` (double), ``code`` and ``alignment``.

    Null and empty vectors, those with a null, infinite or NaN component and those of length zero have no direction
    and are left out, as are rows without an id. Vectors are scaled by a power of two, which changes no cosine and keeps the squares of
    very large and very small components in range. Repeated rows stay; ``nearest`` counts an id once.
    """
    values = F.col(vector).cast("array<double>")
    whole = F.col(key).isNotNull() & ~F.exists(values, lambda x: x.isNull())
    named = vectors.filter(whole).select(F.col(key).alias("id"), values.alias("vector"))
    largest = named.withColumn("__largest", F.array_max(F.transform("vector", F.abs)))
    # NaN counts as larger than infinity.
    usable = largest.filter((F.col("__largest") > 0) & (F.col("__largest") < float("inf")))
    scale = F.pow(F.lit(2.0), F.floor(F.log2("__largest")))
    scaled = usable.withColumn("__scale", scale).select("id", F.transform("vector", lambda x: x / F.col("__scale")).alias("vector"))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                codes, alignment = encode(np.stack(rows["vector"].to_list()))
                yield rows.assign(size=size, code=[c.tobytes() for c in codes], alignment=alignment)[
                    ["id", "size", "vector", "code", "alignment"]
                ]

    id_type = vectors.schema[key].dataType.simpleString()
    return scaled.mapInPandas(coded, f"id {id_type}, size int, vector array<double>, code binary, alignment double")


def _search_block(k: int, deviations: float):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            vectors, ids = np.stack(rows["vector"].to_list()), rows["id"].to_numpy()
            # Rows of one id lie together and count as one candidate, the nearest of them.
            firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            signs = corners(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), vectors.shape[1])
            asked = np.stack(queries["vector"].to_list())
            asked_lengths = np.sqrt((asked * asked).sum(axis=1))
            for at in range(0, len(queries), 256):
                part = slice(at, at + 256)
                cosines, error = estimate(
                    asked[part] / asked_lengths[part, None], signs, rows["alignment"].to_numpy(), deviations
                )
                for i, own in enumerate(queries["id"].iloc[part]):
                    low = np.maximum.reduceat(np.where(ids == own, -np.inf, cosines[i] - error), firsts)
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero((cosines[i] + error >= least) & (ids != own))
                    exact = (vectors[near] * asked[at + i]).sum(axis=1) / (lengths[near] * asked_lengths[at + i])
                    order = np.lexsort((ids[near], -exact))
                    if len(firsts) < len(ids):
                        order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])]
                    best = order[:k]
                    found += zip([own] * len(best), ids[near][best], exact[best])
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, deviations: float = 4.0) -> DataFrame:
    """The ``k`` nearest vectors of ``index`` for each row of ``queries``, which come from an index too.

    Index and queries are dealt to blocks of about ``BLOCK_ROWS`` rows, and every block of queries meets every
    block of the index, so memory is bounded by two blocks. There, codes give an estimate and an error bound for each
    cosine; vectors whose upper bound reaches the ``k``-th best lower bound are compared exactly, in double precision.
    A true neighbour is missed only where an estimate errs by more than ``deviations`` standard deviations.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the exact cosine; ties go to the smaller id. A query's own id is no
    candidate, vectors are compared with those of equal size only, and a query without candidates has no rows. An id that occurs in
    several rows, as query or as candidate, counts once, with the largest cosine of any of its vectors.
    """

    def blocks(rows: DataFrame) -> int:
        return max(1, -(-rows.count() // BLOCK_ROWS))

    n_index, n_queries = blocks(index), blocks(queries)

    def own_block(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")

    def every_block(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = index.withColumn("i", own_block(n_index, 1)).withColumn("q", every_block(n_queries))
    asked = queries.select("id", "size", "vector").withColumn("q", own_block(n_queries, 2)).withColumn("i", every_block(n_index))
    id_type = index.schema["id"].dataType.simpleString()
    found = (
        asked.groupBy("size", "q", "i")
        .cogroup(placed.groupBy("size", "q", "i"))
        .applyInPandas(_search_block(k, deviations), f"query_id {id_type}, id {id_type}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50, among all others."""
    index = stage(build_index(read(spark, tables_dir, "embeddings")))
    found = nearest(index, index.filter(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
