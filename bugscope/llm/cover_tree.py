"""Link vectors of one label whose cosine reaches a threshold, by dual traversal of cover trees.

On unit vectors a cosine is a distance. Each block of vectors becomes a tree of nested
balls with halving radii. Two balls too far apart hold no link, two balls close
enough are linked throughout, and only the others are opened. The blocks themselves are
the top of the tree: the same two bounds settle most pairs of blocks before any vector moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.components import connected_components
from bugscope.llm.storage import corpus_table, stored

COSINE = 0.93
#: Radii of the nested balls.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors in one tree.
BLOCK = 4096
#: Sampled vectors around which blocks are formed, at most; they go out to all tasks.
CENTRES = 2048
#: Distances compared at once by a task.
CELLS = 2_000_000
#: Ball pairs with no more pairs of vectors than this are compared vector by vector.
SMALL = 4096
#: Bounds closer than this to the threshold decide nothing.
SLACK = 1e-6

POINT = "vector array<double>, point long, weight long"


def distance(cosine: float | np.ndarray) -> np.ndarray:
    """Distance of two unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Ball number of each point: the first free point opens a ball and takes all free points within ``radius``."""
    ball, free, n = np.full(len(points), -1), np.arange(len(points)), 0
    while len(free):
        near = distance(points[free[:256]] @ points[free].T) <= radius
        still = np.ones(len(free), bool)
        for k in range(len(near)):
            if still[k]:
                near[k, k] = True
                own = still & near[k]
                ball[free[own]] = n
                still &= ~own
                n += 1
        free = free[still]
    return ball


def paths(points: np.ndarray) -> np.ndarray:
    """Ball numbers of each point from the largest radius to the smallest, then its own place.

    In the order of these paths every ball is one run that begins with its centre.
    """
    order = np.argsort(-(points @ points.sum(axis=0)), kind="stable")
    path = np.zeros((len(points), len(RADII) + 1), np.int32)
    path[order, -1] = np.arange(len(points))
    groups = [order]
    for level, radius in enumerate(RADII):
        inner = []
        for group in groups:
            ball = cover(points[group], radius)
            path[group, level] = ball
            for k in np.flatnonzero(np.bincount(ball) > 1):
                inner.append(group[ball == k])
        groups = inner
    return path


class Tree:
    """The vectors of a block in order of their paths, and at every level the runs that are balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray, path: np.ndarray):
        order = np.lexsort(path.T[::-1])
        self.ids, self.vectors, self.weights, path = ids[order], vectors[order], weights[order], path[order]
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        new = np.ones(path.shape, bool)
        new[1:] = np.logical_or.accumulate(path[1:] != path[:-1], axis=1)
        self.starts = [np.zeros(1, np.int64), *(np.flatnonzero(c) for c in new.T)]
        self.sizes, self.radii, self.totals = [], [], []
        for starts in self.starts:
            sizes = np.diff(np.append(starts, len(ids)))
            reach = distance((self.unit * self.unit[np.repeat(starts, sizes)]).sum(axis=1))
            self.sizes.append(sizes)
            self.radii.append(np.where(sizes > 1, np.maximum.reduceat(reach, starts), 0))
            self.totals.append(np.add.reduceat(self.weights, starts))

    def inner(self, level: int, ball: int) -> np.ndarray:
        """Balls of the next level inside a ball."""
        start = self.starts[level][ball]
        return np.arange(*np.searchsorted(self.starts[level + 1], [start, start + self.sizes[level][ball]]))


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b`` pairwise; ``root`` names each element's group by its smallest member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def links(a: Tree, b: Tree, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights of what each vector of ``a`` (then of ``b``, if it is another tree) is linked with, and their groups.

    A vector is linked with itself. Groups are named by the place of one member.
    """
    limit, same, shift = float(distance(least)), a is b, 0 if a is b else len(a.ids)
    held = np.zeros(len(a.ids) + (0 if same else len(b.ids)), np.int64)
    root = np.arange(len(held))
    open_pairs = [(0, 0, 0)]
    while open_pairs:
        level, p, q = open_pairs.pop()
        left, right, level = a.inner(level, p), b.inner(level, q), level + 1
        starts, others = a.starts[level], b.starts[level]
        for rows in np.array_split(left, len(left) * len(right) // CELLS + 1):
            gap = distance(a.unit[starts[rows]] @ b.unit[others[right]].T)
            reach = a.radii[level][rows][:, None] + b.radii[level][right]
            whole = gap + reach <= limit - SLACK
            some = ~whole & (gap - reach <= limit + SLACK)
            i, j = np.nonzero(whole)
            i, j = rows[i], right[j]
            _add(held, root, starts, a.sizes[level], 0, i, b.totals[level][j])
            if not same:
                _add(held, root, others, b.sizes[level], shift, j, a.totals[level][i])
            merge(root, starts[i], others[j] + shift)
            i, j = np.nonzero(some)
            i, j = rows[i], right[j]
            few = a.sizes[level][i] * b.sizes[level][j] <= SMALL
            open_pairs += [(level, int(x), int(y)) for x, y in zip(i[~few], j[~few], strict=True)]
            i, j = i[few], j[few]
            ends = np.cumsum(a.sizes[level][i] * b.sizes[level][j])
            for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(ends // (CELLS // 16))) + 1):
                x, y = _members(starts[i[part]], a.sizes[level][i[part]], others[j[part]], b.sizes[level][j[part]])
                u, v = a.vectors[x], b.vectors[y]
                linked = (u * v).sum(axis=1) / (np.sqrt((u * u).sum(axis=1)) * np.sqrt((v * v).sum(axis=1))) >= least
                # A vector is linked with itself, whatever rounding makes of its cosine.
                linked |= same & (x == y)
                x, y = x[linked], y[linked]
                np.add.at(held, x, b.weights[y])
                if not same:
                    np.add.at(held, y + shift, a.weights[x])
                merge(root, x, y + shift)
    return held, root


def _add(held: np.ndarray, root: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shift: int, balls: np.ndarray, weights: np.ndarray) -> None:
    """Credit every vector of some balls with the weight that the whole ball is linked with."""
    total = np.bincount(balls, weights, minlength=len(starts)).astype(np.int64)
    held[shift : shift + sizes.sum()] += np.repeat(total, sizes)
    several = np.flatnonzero((total > 0) & (sizes > 1))
    x, y = _members(starts[several], sizes[several], starts[several], np.ones(len(several), np.int64))
    merge(root, x + shift, y + shift)


def _members(starts: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of paired runs."""
    pairs = sizes * other_sizes
    row = np.repeat(np.arange(len(pairs)), pairs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    return starts[row] + at // other_sizes[row], others[row] + at % other_sizes[row]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _grow(table: pa.Table) -> pa.Table:
    """Add the paths of a block's tree, and the distance of each vector from the block's centre."""
    vectors = _matrix(table["vector"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    path = paths(unit)
    reach = distance(unit @ unit[np.argmin(path[:, -1])])
    reach[np.argmin(path[:, -1])] = 0
    return table.append_column("path", pa.array(list(path), pa.list_(pa.int32()))).append_column("reach", pa.array(reach))


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        trees = []
        for s in np.unique(side):
            part = table.filter(pa.array(side == s))
            trees.append(Tree(part["point"].to_numpy(), _matrix(part["vector"]), part["weight"].to_numpy(), _matrix(part["path"])))
        held, root = links(trees[0], trees[-1], least)
        ids = np.concatenate([t.ids for t in trees])
        return pa.table({"point": ids[held > 0], "held": held[held > 0], "other": ids[root][held > 0]})

    return compare


def _nearest_centre(centres: list, limit: float):
    """Add to each vector the nearest sampled vector of its group (-1: none) and whether it lies in the inner ball around it."""
    groups = {}
    for k, (group, vector) in enumerate(centres):
        groups.setdefault(group, []).append((k, np.array(vector) / np.linalg.norm(vector)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, inner = np.full(len(batch), -1), np.zeros(len(batch), bool)
            own = np.array(batch.column("group").to_pylist(), object)
            for group in set(own) & set(groups):
                rows = np.flatnonzero(own == group)
                numbers, unit = zip(*groups[group], strict=True)
                vectors = _matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))]))
                cosine = vectors @ np.stack(unit).T / np.linalg.norm(vectors, axis=1, keepdims=True)
                cell[rows] = np.array(numbers)[cosine.argmax(axis=1)]
                inner[rows] = distance(cosine.max(axis=1)) <= limit / 2 - SLACK
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(inner)], [*batch.schema.names, "cell", "inner"])

    return assign


def _cosine(a: str, b: str) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda u, v: u * v), F.lit(0.0), lambda total, z: total + z)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def cosine_links(vectors: DataFrame, least: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and whether it is ``kept`` as its component's smallest id.

    Two vectors of equal, non-NULL labels are linked when their cosine is ``least`` or more, in double precision. Vectors
    that are NULL, zero or hold a NULL or non-finite component are linked with nothing, and neither are vectors of
    different lengths. Rows that share an id are one vector (of the smallest label and vector); rows
    without an id are left out.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    group = F.when(usable & F.col("label").isNotNull(), F.concat_ws(":", F.size("vector"), "label"))
    rows = rows.filter(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")
    # Equal vectors share two 64-bit hashes and are one point, so a group of copies costs no more than its ids.
    rows = stored(rows.select("vec_id", group.alias("group"), "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")), "vectors")
    able = rows.filter(F.col("group").isNotNull())
    points = able.groupBy("group", "h1", "h2").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("weight"))
    points = stored(points, "points")
    held = _point_links(points.select("group", "vector", "point", "weight"), least)
    members = able.select("vec_id", "group", "h1", "h2").join(points.select("group", "h1", "h2", "point"), ["group", "h1", "h2"]).select("vec_id", "point")
    found = members.join(held, "point").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _point_links(points: DataFrame, least: float) -> DataFrame:
    """(point, n_links, component_id) for distinct points, whose weights say how many vectors they stand for."""
    limit = float(distance(least))
    n = min(CENTRES, -(-points.count() // BLOCK))
    # At most CENTRES vectors.
    centres = [(r.group, r.vector) for r in points.orderBy(F.xxhash64("point")).limit(n).select("group", "vector").collect()]
    celled = stored(points.mapInArrow(_nearest_centre(centres, limit), f"group string, {POINT}, cell long, inner boolean"), "cells")
    sizes = celled.groupBy("group", "cell", "inner").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("point"), F.col("parts"))
    blocks = celled.join(sizes, ["group", "cell", "inner"]).select(
        "group", F.concat_ws("/", "group", "cell", "inner", part).alias("block"), "vector", "point", "weight"
    )
    schema = f"group string, block string, {POINT}, path array<int>, reach double"
    grown = stored(blocks.groupBy("block").applyInArrow(_grow, schema), "trees")

    # One row per block of up to BLOCK vectors: its centre, radius and weight.
    balls = stored(
        grown.groupBy("group", "block").agg(
            F.min_by("vector", "reach").alias("centre"), F.min_by("point", "reach").alias("lead"), F.max("reach").alias("radius"), F.sum("weight").alias("total")
        ),
        "blocks",
    )
    other = balls.select(F.col("group"), *[F.col(c).alias(f"{c}_b") for c in balls.columns if c != "group"])
    gap = F.when(F.col("block") == F.col("block_b"), 0.0).otherwise(F.sqrt(F.greatest(2 - 2 * _cosine("centre", "centre_b"), F.lit(0.0))))
    reach = F.col("radius") + F.col("radius_b")
    pairs = balls.join(other, "group").filter("block <= block_b").withColumn("gap", gap)
    pairs = pairs.withColumn("whole", F.col("gap") + reach <= limit - SLACK).filter(F.col("whole") | (F.col("gap") - reach <= limit + SLACK))
    pairs = stored(pairs.select("block", "block_b", "lead", "lead_b", "total", "total_b", "whole"), "block-pairs")

    whole, some = pairs.filter("whole"), pairs.filter("not whole")
    one_way = whole.select("block", F.col("total_b").alias("held"), "lead").unionByName(
        whole.filter("block <> block_b").select(F.col("block_b").alias("block"), F.col("total").alias("held"), F.col("lead_b").alias("lead"))
    )
    credit = one_way.groupBy("block").agg(F.sum("held").alias("held"), F.min("lead").alias("other"))
    linked = grown.select("block", "point").join(credit, "block").select("point", "held", "other")
    pair = F.concat_ws("|", "block", "block_b").alias("pair")
    sides = some.select(pair, "block", F.lit(0).alias("side")).unionByName(some.filter("block <> block_b").select(pair, F.col("block_b").alias("block"), F.lit(1).alias("side")))
    compared = grown.select("block", "vector", "point", "weight", "path").join(sides, "block").drop("block")
    linked = linked.unionByName(compared.groupBy("pair").applyInArrow(_compare(least), "point long, held long, other long"))
    linked = stored(linked, "links")

    edges = linked.select(F.col("point").alias("a"), F.col("other").alias("b")).unionByName(whole.select(F.col("lead").alias("a"), F.col("lead_b").alias("b")))
    groups = connected_components(edges.filter("a <> b")).distinct()
    counts = linked.groupBy("point").agg((F.sum("held") - 1).alias("n_links"))
    return counts.join(groups, counts["point"] == groups["node"], "left").select("point", "n_links", F.coalesce("component", "point").alias("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the stored embeddings of each label, and the one of each group to keep."""
    return cosine_links(corpus_table(spark, data_dir, "embeddings"))
