"""Find benchmark items that leaked into documents, copied or edited.

Each item's word trigrams are seeds. Where a document holds a seed, the
stretch around it is aligned with the item by the Smith-Waterman method, which
scores inserted, dropped and replaced words. Items go out to the tasks in
blocks of bounded size, and every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm import words
from bugscope.llm.storage import corpus_table

#: Words of the items in one block.
BLOCK_WORDS = 2_000_000
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
#: Alignment score, as a share of a perfect copy's, from which an item counts as leaked.
LEAKED = 0.6
#: Words of the stretches aligned at once.
CELLS = 500_000
RESULT = "doc_id long, item_id long, score double, first_word long, last_word long"


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of all words, without punctuation and case."""
    start, end, text = words.split_words(data, offsets, words.MARKS)
    return words.word_hashes(data, start, end), text


def seed_hashes(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(hashes) - SEED_WORDS + 1, 0), np.uint64)
    for k in range(SEED_WORDS):
        out = words.mix(out + hashes[k : k + len(out)])
    return out


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Item ids and word hashes in blocks; items without words or id are left out."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(id_col).cast("long"), F.col(text_col)).filter(F.col(id_col).isNotNull()).distinct().toLocalIterator():
        data = np.frombuffer((row[1] or "").encode(), np.uint8)
        hashes, _ = text_words(data, np.array([0, len(data)]))
        if len(hashes):
            ids.append(row[0])
            texts.append(hashes)
            size += len(hashes)
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


class Seeds:
    """All trigrams of a block of items, for lookup by hash. An edited copy may have lost any of them, rare ones first."""

    def __init__(self, ids: list[int], texts: list[np.ndarray]):
        self.ids, self.texts = np.array(ids), texts
        found = [seed_hashes(hashes) for hashes in texts]
        counts = [len(seeds) for seeds in found]
        self.hashes, self.item = np.concatenate(found), np.repeat(np.arange(len(texts)), counts)
        self.place = np.concatenate([np.arange(n) for n in counts])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.item, self.place = self.hashes[order], self.item[order], self.place[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word position, item and place in the item of every seed found."""
        seeds = seed_hashes(hashes)
        low = np.searchsorted(self.hashes, seeds)
        at = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == seeds) if len(self.hashes) else low[:0]
        low = low[at]
        n = np.searchsorted(self.hashes, seeds[at], "right") - low
        own = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.repeat(at, n), self.item[own].astype(np.int64), self.place[own].astype(np.int64)


def align(item: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``stretches``, and the column where it ends."""
    slope = GAP * np.arange(stretches.shape[1] + 1)
    above = np.zeros((len(stretches), stretches.shape[1] + 1))
    score, end = np.zeros(len(stretches)), np.zeros(len(stretches), np.int64)
    for word in item:
        row = np.maximum(above - GAP, 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(stretches == word, MATCH, MISMATCH), out=row[:, 1:])
        # Gaps along the row: each cell may come from any cell before it.
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        column = above.argmax(axis=1)
        best = above[np.arange(len(above)), column]
        end = np.where(best > score, column - 1, end)
        score = np.maximum(score, best)
    return score, end


def cut_wide(
    doc: np.ndarray, own: np.ndarray, low: np.ndarray, width: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut stretches much wider than their item into overlapping ones that each alignment fits into."""
    # An alignment that scores at all has fewer gaps than twice the item's words.
    overlap = 3 * length + 2
    step = 4 * overlap
    parts = np.maximum(-(-(width - overlap) // step), 1)
    row = np.repeat(np.arange(len(low)), parts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = number * step[row]
    return doc[row], own[row], low[row] + begin, np.minimum(width[row] - begin, (step + overlap)[row])


def leaks_in(seeds: Seeds, hashes: np.ndarray, text: np.ndarray) -> list[tuple[int, int, float, int, int]]:
    """Rows (text, item, score, first and last word) of the best leak of each item in each text."""
    at, item, place = seeds.find(hashes)
    whole = text[at] == text[np.minimum(at + SEED_WORDS - 1, len(text) - 1)] if len(at) else np.zeros(0, bool)
    at, item, shift = at[whole], item[whole], (at - place)[whole]
    if not len(at):
        return []
    order = np.lexsort((shift, text[at], item))
    at, item, shift = at[order], item[order], shift[order]
    length = np.array([len(x) for x in seeds.texts])[item]
    # Seeds on nearly the same diagonal belong to one copy of the item.
    fresh = np.ones(len(at), bool)
    fresh[1:] = (item[1:] != item[:-1]) | (text[at[1:]] != text[at[:-1]]) | (shift[1:] - shift[:-1] > length[1:] // 4 + 1)
    begins = np.flatnonzero(fresh)
    spare = length[begins] // 4 + 2
    low = shift[begins] - spare
    width = np.maximum.reduceat(shift, begins) + length[begins] + spare - low
    doc, own = text[at[begins]], item[begins]
    doc, own, low, width = cut_wide(doc, own, low, width, length[begins])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    texts_begin = np.searchsorted(text, doc)
    for k in np.unique(own):
        mine = np.flatnonzero(own == k)
        mine = mine[np.argsort(width[mine], kind="stable")]
        for part in np.split(mine, np.flatnonzero(np.diff(np.cumsum(width[mine]) // CELLS)) + 1):
            index = low[part][:, None] + np.arange(width[part].max())
            inside = (index >= 0) & (index < len(text)) & (index < (low + width)[part][:, None])
            index = np.clip(index, 0, len(text) - 1)
            stretch = np.where(inside & (text[index] == doc[part][:, None]), hashes[index], np.uint64(0))
            score, end = align(seeds.texts[k], stretch)
            score /= MATCH * len(seeds.texts[k])
            hit = np.flatnonzero(score >= LEAKED)
            if len(hit):
                # The same alignment read backwards ends where it began.
                _, back = align(seeds.texts[k][::-1], stretch[hit, ::-1])
                first = low[part][hit] + stretch.shape[1] - 1 - back - texts_begin[part][hit]
                last = low[part][hit] + end[hit] - texts_begin[part][hit]
                for row in zip(doc[part][hit].tolist(), score[hit].tolist(), first.tolist(), last.tolist(), strict=True):
                    key = (row[0], int(k))
                    if key not in best or row[1] > best[key][0]:
                        best[key] = row[1:]
    return [(*key, *value) for key, value in sorted(best.items())]


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Rows (doc_id, item_id, score, first_word, last_word), one per document and item that leaked into it.

    ``score`` is 1 for an exact copy, whatever its punctuation and case; words are counted from 0 without
    punctuation. NULL and empty texts and items match nothing. Items shorter than three words have no seed and are not looked for,
    nor are copies that keep no three words of the item in a row.
    Repeated rows of ``docs`` give repeated rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], RESULT)
    for ids, hashes in item_blocks(items, item_col, item_text_col):
        found = found.unionByName(texts.mapInArrow(_searcher(Seeds(ids, hashes)), RESULT))
    return found


def _searcher(seeds: Seeds):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part, at in words.pieces(*words.text_bytes(batch.column(1))):
                rows = leaks_in(seeds, *text_words(part, at))
                if rows:
                    doc, item, *rest = zip(*rows, strict=True)
                    columns = [batch.column(0).take(pa.array(np.array(doc) + first)), pa.array(seeds.ids[list(item)]), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "first_word", "last_word"])

    return search


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
