"""Exact similarity self-join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. The join never lists all pairs of a group:

1. Documents with equal sets count once.
2. Shingles found in one set only cannot be shared, so a set keeps just the
   others, and a set with too few of them has no partner. This leaves the
   near copies and little else.
3. What is left is indexed by its rarest shingles; sets that meet there form
   families, and a partner always lies in the same family.
4. Families are joined in blocks by set size, skipping blocks whose sizes
   cannot reach the threshold. In a block, the overlaps of one set with all
   others are derived from those of the set before it: only the index lists
   of shingles in which the two differ are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm import words
from bugscope.llm.components import connected_components
from bugscope.llm.storage import corpus_table, stored

#: Similarity threshold as a fraction: 75 / 100.
THRESHOLD = (75, 100)
#: Shingle entries that one task of the index exchange handles.
ENTRIES_PER_TASK = 3_000_000
#: Sets in a block of a large family; smaller families are joined whole.
BLOCK_SETS = 1_500


def shingle_links(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: tuple[int, int] = THRESHOLD
) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the row, itself
    included. A NULL or blank text has no shingles and links with nothing; a
    text shorter than ``width`` words has its word sequence as one shingle.
    Rows with equal texts link. A NULL id is no candidate for smallest id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sizes = stored(
        texts.mapInArrow(lambda batches: _measure(batches, width), "doc_id long, n_shingles long, set_id long"), "sets"
    )
    entries = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = int(entries // ENTRIES_PER_TASK) + 1
    kept = stored(_shared_sets(texts, width, threshold, tasks), "shared-sets")
    links = _links(kept, threshold)
    reached = connected_components(links)
    # Only sets with copies or links need more than the row's own id.
    copies = sizes.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"))
    linked = copies.join(reached.withColumnRenamed("node", "set_id"), "set_id", "left")
    linked = stored(linked.filter("n > 1 or component is not null"), "linked")
    lowest = linked.filter("component is not null").groupBy("component").agg(F.min("low").alias("lowest"))
    linked = stored(
        linked.join(lowest, "component", "left").select("set_id", F.coalesce("lowest", "low").alias("component_id")), "reach"
    )
    return sizes.join(linked, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _set_ids(text: np.ndarray, tokens: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and an id that equal sets share."""
    counts = np.bincount(text, minlength=texts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(tokens + np.uint64(1)))])
    ends = np.cumsum(counts)
    return counts, words.mix((sums[ends] - sums[ends - counts]) + counts.astype(np.uint64)).view(np.int64)


def _measure(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = words.text_bytes(batch.column(1))
        sizes, ids = [], []
        for _, part, at in words.pieces(data, offsets):
            n, set_id = _set_ids(*words.shingle_sets(part, at, width), len(at) - 1)
            sizes.append(n)
            ids.append(set_id)
        if sizes:
            n = np.concatenate(sizes)
            set_id = pa.array(np.concatenate(ids), mask=n == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), set_id], ["doc_id", "n_shingles", "set_id"]
            )


SLICE = "bucket int, sets binary, sizes binary, counts binary, low binary, high binary"
SHARED = "bucket int, sets binary, sizes binary, counts binary, tokens binary, spread binary"
KEPT = "set_id long, n int, prefix array<long>, tokens binary"


def _shared_sets(texts: DataFrame, width: int, threshold: tuple[int, int], tasks: int) -> DataFrame:
    """Sets that may have a partner, reduced to shingles that other sets hold too.

    Shingles travel packed in arrays, cut by hash range on the way to the task
    that counts the sets of each, and by set on the way back.
    """
    sliced = texts.select("text").mapInArrow(lambda batches: _slices(batches, width, tasks), SLICE)
    shared = sliced.groupBy("bucket").applyInPandas(lambda group: _shared(group, tasks), SHARED)
    return shared.groupBy("bucket").applyInPandas(lambda group: _reduced(group, threshold), KEPT)


def _slices(batches: Iterator[pa.RecordBatch], width: int, tasks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = words.text_bytes(batch.column(0))
        rows = {}
        for _, part, at in words.pieces(data, offsets):
            text, tokens = words.shingle_sets(part, at, width)
            n, set_id = _set_ids(text, tokens, len(at) - 1)
            bucket = ((tokens >> np.uint64(16)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket * len(at) + text, kind="stable")
            text, tokens, bucket = text[order], tokens[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(tokens)], strict=True):
                if high > low:
                    own, counts = np.unique(text[low:high], return_counts=True)
                    rows.setdefault(int(bucket[low]), []).append(
                        (set_id[own], n[own].astype(np.int32), counts.astype(np.int32),
                         (tokens[low:high] & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                         (tokens[low:high] >> np.uint64(32)).astype(np.uint16))
                    )
        if rows:
            packed = [[np.concatenate(x).tobytes() for x in zip(*parts, strict=True)] for parts in rows.values()]
            columns = [pa.array(list(rows), pa.int32()), *(pa.array(list(x), pa.binary()) for x in zip(*packed, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "sets", "sizes", "counts", "low", "high"])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _shared(group: pd.DataFrame, tasks: int) -> pd.DataFrame:
    """Of one hash range, the shingles found in at least two different sets, dealt out by set."""
    sets, sizes, counts = _joined(group.sets, np.int64), _joined(group.sizes, np.int32), _joined(group.counts, np.int32)
    tokens = _joined(group.low, np.uint32).astype(np.uint64) | (_joined(group.high, np.uint16).astype(np.uint64) << np.uint64(32))
    once = np.zeros(len(sets), bool)
    once[np.unique(sets, return_index=True)[1]] = True
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), counts)
    keep = once[owner]
    owner, tokens = owner[keep], tokens[keep]
    order = np.argsort(tokens)
    tokens, owner = tokens[order], owner[order]
    run = np.cumsum(np.concatenate([[0], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
    spread = np.bincount(run)[run] if len(run) else run
    keep = spread > 1
    owner, tokens, spread = owner[keep], tokens[keep], spread[keep]
    to = (sets[owner].view(np.uint64) % np.uint64(tasks)).astype(np.int64)
    order = np.lexsort((owner, to))
    owner, tokens, spread, to = owner[order], tokens[order], spread[order], to[order]
    rows = []
    cuts = np.flatnonzero(np.diff(to)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(to)], strict=True):
        if high > low:
            own, n = np.unique(owner[low:high], return_counts=True)
            # The order of shingles needs their spread only roughly: its power of two.
            rough = np.frexp(spread[low:high])[1].astype(np.uint8)
            parts = (sets[own], sizes[own], n.astype(np.int32), tokens[low:high], rough)
            rows.append((int(to[low]), *(x.tobytes() for x in parts)))
    return pd.DataFrame(rows, columns=["bucket", "sets", "sizes", "counts", "tokens", "spread"])


def _reduced(group: pd.DataFrame, threshold: tuple[int, int]) -> pd.DataFrame:
    """Whole sets of shared shingles, rarest first, for sets that have enough of them to have a partner."""
    sets, sizes, counts = _joined(group.sets, np.int64), _joined(group.sizes, np.int32), _joined(group.counts, np.int32)
    tokens, spread = _joined(group.tokens, np.uint64), _joined(group.spread, np.uint8)
    names, first, owner = np.unique(sets, return_index=True, return_inverse=True)
    owner = np.repeat(owner, counts)
    # Least overlap that a partner of the smallest possible size would need.
    size = sizes[first].astype(np.int64)
    least = -(-size * threshold[0] // threshold[1])
    have = np.bincount(owner, minlength=len(names))
    keep = (have >= least)[owner]
    owner, keys = owner[keep], (tokens | (spread.astype(np.uint64) << np.uint64(48)))[keep]
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    rows = []
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(owner)], strict=True):
        if high > low:
            k = owner[low]
            # A partner shares one of the first (size - least + 1) shingles; those found in no other set come first.
            prefix = keys[low : low + have[k] - least[k] + 1]
            rows.append((names[k], size[k], prefix.view(np.int64), keys[low:high].tobytes()))
    return pd.DataFrame(rows, columns=["set_id", "n", "prefix", "tokens"])


def _links(kept: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Edges ``(a, b)`` between set ids that join the same sets as all links do."""
    postings = kept.select("set_id", F.explode("prefix").alias("token"))
    heads = postings.groupBy("token").agg(F.min("set_id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    meets = postings.join(heads, "token").filter("set_id <> head").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    family = connected_components(meets)
    # Partners differ in size by less than the threshold's ratio, so they lie in the same or the next size class.
    ratio = float(np.log(threshold[1] / threshold[0]))
    members = kept.join(family.withColumnRenamed("node", "set_id").withColumnRenamed("component", "family"), "set_id").select(
        "set_id", "n", "tokens", "family", F.floor(F.log("n") / ratio + 1e-9).cast("int").alias("size_class")
    )
    members = stored(members, "members")
    counts = members.groupBy("family", "size_class").agg(F.count(F.lit(1)).alias("sets"))
    whole = counts.groupBy("family").agg(F.sum("sets").alias("family_sets"))
    blocks = F.ceil(F.col("sets") / F.lit(BLOCK_SETS)).cast("int")
    own = counts.select("family", "size_class", blocks.alias("blocks"))
    above = counts.select("family", (F.col("size_class") - 1).alias("size_class"), blocks.alias("above"))
    below = counts.select("family", (F.col("size_class") + 1).alias("size_class"), blocks.alias("below"))
    layout = own.join(above, ["family", "size_class"], "left").join(below, ["family", "size_class"], "left")
    layout = stored(layout.join(whole, "family"), "layout")
    tasks = int((layout.agg(F.sum("blocks")).first()[0] or 0) // 64) + 1
    placed = members.join(layout, ["family", "size_class"]).withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    small = placed.filter(F.col("family_sets") <= BLOCK_SETS).select(
        F.concat(F.lit("f"), F.pmod(F.xxhash64("family"), F.lit(tasks))).alias("task"), "family", F.lit(0).alias("side"), "set_id", "n", "tokens"
    )
    partners = F.expr(
        """explode(concat(
             transform(sequence(0, blocks - 1), t -> struct(
                 concat_ws('/', family, size_class, least(block, t), size_class, greatest(block, t)) as task,
                 if(t < block, 1, 0) as side)),
             if(above is null, array(), transform(sequence(0, above - 1), t -> struct(
                 concat_ws('/', family, size_class, block, size_class + 1, t) as task, 0 as side))),
             if(below is null, array(), transform(sequence(0, below - 1), t -> struct(
                 concat_ws('/', family, size_class - 1, t, size_class, block) as task, 1 as side)))))"""
    )
    large = placed.filter(F.col("family_sets") > BLOCK_SETS).select("family", "set_id", "n", "tokens", partners.alias("to"))
    large = large.select("to.task", "family", "to.side", "set_id", "n", "tokens")
    return small.unionByName(large).groupBy("task").applyInPandas(lambda group: _join_families(group, threshold), "a long, b long")


def _join_families(group: pd.DataFrame, threshold: tuple[int, int]) -> pd.DataFrame:
    edges = []
    for _, family in group.groupby("family", sort=False):
        if len(family) > 1:
            family = family.sort_values(["n", "set_id"])
            tokens = [np.frombuffer(x, np.uint64) for x in family.tokens]
            edges += join_sets(family.n.to_numpy(np.int64), tokens, threshold, family.side.to_numpy(), family.set_id.to_numpy())
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def join_sets(
    sizes: np.ndarray, sets: list[np.ndarray], threshold: tuple[int, int], side: np.ndarray, names: np.ndarray
) -> list[tuple[int, int]]:
    """Edges that connect whatever the links of ``sets`` connect.

    Sets come in order of size. ``side`` splits them in two; if both sides
    have members, only pairs across them are looked at. ``sizes`` may exceed
    the lengths of ``sets``, which leave out shingles that no other set has.
    """
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(x) for x in sets])
    ends = np.cumsum(lengths)
    own = [ids[e - n : e] for e, n in zip(ends, lengths, strict=True)]
    # Index: for every shingle, the sets that hold it.
    holders = np.repeat(np.arange(len(sets)), lengths)[np.argsort(ids, kind="stable")]
    length = np.bincount(ids)
    begin = np.cumsum(length) - length
    across = side.min() != side.max()
    lowest_partner = np.searchsorted(sizes, -(-sizes * threshold[0] // threshold[1]))

    def held(shingles: np.ndarray) -> np.ndarray:
        n = length[shingles]
        at = np.repeat(begin[shingles] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(holders[at], minlength=len(sets))

    group = np.arange(len(sets))
    edges: list[tuple[int, int]] = []
    before, member = own[0], np.zeros(len(length), bool)
    overlap = held(before)
    member[before] = True
    for x in range(1, len(sets)):
        # Answers of this set from those of the last one, by the shingles in which they differ.
        came = own[x][~member[own[x]]]
        member[own[x]] = False
        went = before[member[before]]
        if length[came].sum() + length[went].sum() < length[own[x]].sum():
            overlap = overlap + held(came) - held(went)
        else:
            overlap = held(own[x])
        member[went] = False
        member[own[x]] = True
        before = own[x]
        low = lowest_partner[x]
        shared = overlap[low:x]
        close = shared * sum(threshold) >= threshold[0] * (sizes[low:x] + sizes[x])
        if across:
            close &= side[low:x] != side[x]
        close = np.flatnonzero(close) + low
        for other in np.unique(group[close]):
            if other != group[x]:
                edges.append((int(names[x]), int(names[other])))
                group[group == group[x]] = other
    return edges


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy class of every stored document: five-word shingles, similarity of at least 0.75."""
    return shingle_links(corpus_table(spark, data_dir, "documents"))
