"""Nearest neighbours by cosine, with one-bit codes of randomly rotated vectors.

Each vector is scaled to unit length, rotated at random and reduced to the signs of
its components, packed into 64-bit words, and one correction factor. Packed bits
estimate the cosine of a query with every vector, with a known error bound;
only vectors whose bound still allows a place among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.storage import corpus_table, stored

#: Bits of a query's components; the vectors' own have one.
QUERY_BITS = 6
#: Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 4.0
#: Queries that go out to all vectors together.
QUERY_BLOCK = 20_000
#: Estimates held at once by a task.
CELLS = 2_000_000


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, padded so that codes fill whole 64-bit words."""
    size = -(-dims // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0][:dims]


def pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (vec_id, embedding) with their packed signs and correction factor."""
    for batch in batches:
        code, factor = [], []
        for vector in batch.embedding:
            turned = (vector / np.linalg.norm(vector)) @ _rotation(len(vector))
            code.append(pack((turned > 0)[None])[0].tobytes())
            factor.append(np.abs(turned).sum() / np.sqrt(len(turned)))
        yield batch.assign(code=code, factor=factor)


_ROTATIONS: dict[int, np.ndarray] = {}


def _rotation(dims: int) -> np.ndarray:
    if dims not in _ROTATIONS:
        _ROTATIONS[dims] = rotation(dims)
    return _ROTATIONS[dims]


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact cosines in double precision; equal vectors get equal values."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


class Queries:
    """A block of queries of one dimension, ready for comparison with codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        turned = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ _rotation(vectors.shape[1])
        low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
        levels = np.rint((turned - low) / self.step).astype(np.int64)
        self.planes = [pack((levels >> k) & 1 == 1) for k in range(QUERY_BITS)]
        self.low, self.sums, self.size = low, levels.sum(axis=1, keepdims=True), turned.shape[1]

    def estimate(self, rows: slice, codes: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of some queries with coded vectors, and the error bound of each vector."""
        ones = np.bitwise_count(codes).sum(axis=1).astype(np.int64)
        inner = np.zeros((len(self.ids[rows]), len(codes)))
        for k, plane in enumerate(self.planes):
            inner += sum(np.bitwise_count(plane[rows, w, None] & codes[None, :, w]).astype(np.int64) for w in range(codes.shape[1])) << k
        signed = self.step[rows] * (2 * inner - self.sums[rows]) + self.low[rows] * (2 * ones - self.size)
        bound = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / (factor**2 * (self.size - 1))) + 0.01
        return signed / np.sqrt(self.size) / factor, bound


def best_in_batch(queries: Queries, batch: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one batch for each query."""
    ids = batch.vec_id.to_numpy()
    vectors = np.stack(batch.embedding.to_numpy()).astype(float)
    codes = np.frombuffer(b"".join(batch.code), np.uint64).reshape(len(batch), -1)
    rows = []
    step = max(1, CELLS // len(batch))
    for at in range(0, len(queries.ids), step):
        block = slice(at, at + step)
        guess, bound = queries.estimate(block, codes, batch.factor.to_numpy())
        surest = guess - bound
        for q, query_id in enumerate(queries.ids[block]):
            other = ids != query_id
            count = int(other.sum())
            if not count:
                continue
            floor = np.partition(surest[q][other], max(count - k, 0))[max(count - k, 0)]
            near = np.flatnonzero(other & (guess[q] + bound >= floor))
            exact = cosines(queries.vectors[at + q], vectors[near])
            best = np.lexsort((ids[near], -exact))[:k]
            rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``, ranked from 1.

    Ties go to the smaller id; a vector is no candidate for a query of its own id. Vectors that are
    NULL, zero or hold a NULL or non-finite component take no part, and neither do rows without an id. Rows that
    share an id count once (the smallest vector). Vectors of different lengths are never compared.
    """
    base = stored(_usable(vectors, id_col, vector_col).mapInPandas(encode, "vec_id long, embedding array<double>, code binary, factor double"), "codes")
    asked = stored(_usable(queries, id_col, vector_col), "queries")
    groups = asked.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)).alias("n")).collect()
    found = base.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for dims, n in groups:
        blocks = -(-n // QUERY_BLOCK)
        for block in range(blocks):
            # Bounded by QUERY_BLOCK, however many queries there are.
            part = asked.filter((F.size("embedding") == dims) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if len(part):
                ready = Queries(part.vec_id.to_numpy(), np.stack(part.embedding.to_numpy()).astype(float))
                same = base.filter(F.size("embedding") == dims)
                found = found.unionByName(same.mapInPandas(_searcher(ready, k), found.schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: Queries, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best_in_batch(queries, batch, k)

    return search


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored embedding."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
