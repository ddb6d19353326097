"""Tag toxic spans of texts with a linear-chain conditional random field.

The field labels every word as clean or toxic. Labels of documents are turned
into labels of words first: a word form that occurs almost only in toxic
documents is toxic where it stands. Forward-backward marginals of the words then give
the spans and, aggregated and calibrated, the score of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.sampling import held_out, labelled_sample
from bugscope.llm.storage import corpus_table

#: Training texts of each label.
PER_LABEL = 2_500
#: Toxic words of each training text, drawn from all of it, around which the field is fitted.
TOXIC_WINDOWS = 8
#: Other places of each training text where the field is fitted.
OTHER_WINDOWS = 3
#: Words of a text are tagged in stretches of this many; messages pass from one to the next, so results do not depend on it.
STRETCH = 64
FEATURES = 1 << 18
#: A form labels words if this share of the texts that hold it is toxic, by weight of the two labels.
TOXIC_SHARE = 0.9
#: And if fewer forms than this, of all that were seen, would be in as many toxic texts by chance.
BY_CHANCE = 0.05
#: Word forms whose weights a task remembers; then it starts afresh.
REMEMBERED = 1_000_000
WORD = regex.compile(rb"[^\x20\x09-\x0D]+")
LETTERS = regex.compile(r"\p{L}+")


def forms(word: bytes) -> list[str]:
    """What the model sees of a word: that it is one, its letters in lower case, and their beginning and end."""
    letters = "".join(LETTERS.findall(word.decode(errors="replace").lower()))
    return ["any", f"={letters}", f"^{letters[:4]}", f"^{letters[:5]}", f"{letters[-4:]}$"] if letters else ["any"]


def place(form: str) -> int:
    h = 2166136261
    for b in form.encode():
        h = (h ^ b) * 16777619 & 0xFFFFFFFF
    return (h ^ h >> 15) & (FEATURES - 1)


def potentials(odds: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of both labels of each word, and of passing from one label to the next."""
    return np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], axis=2), np.exp(move - move.max())


def marginals(
    odds: np.ndarray, used: np.ndarray, move: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of a toxic label for each word of each row, expected label changes, and log partition sums.

    ``odds`` holds the weight of the toxic label per word, ``used`` the words in each row
    and ``move`` the weights of passing from one label to the next. ``before`` and ``after`` are
    what the words around a row say of the labels of its first and last word.
    """
    rows, length = odds.shape
    local, step = potentials(odds, move)
    live = np.arange(length) < used[:, None]
    forward, scale = np.zeros((length, rows, 2)), np.ones((length, rows))
    state = local[:, 0] * before
    for t in range(length):
        if t:
            state = np.where(live[:, t, None], (forward[t - 1] @ step) * local[:, t], forward[t - 1])
        scale[t] = state.sum(axis=1)
        forward[t] = state / scale[t][:, None]
    backward, both = np.ones((rows, 2)) * after, np.zeros((2, 2))
    toxic = np.zeros((rows, length))
    for t in range(length - 1, -1, -1):
        p = forward[t] * backward
        toxic[:, t] = p[:, 1] / p.sum(axis=1)
        if t:
            arriving = np.where(live[:, t, None], local[:, t] * backward, 0)
            pair = forward[t - 1][:, :, None] * step * arriving[:, None, :]
            total = pair.sum(axis=(1, 2), keepdims=True)
            both += (pair / np.where(total > 0, total, 1)).sum(axis=0)
            backward = np.where(live[:, t, None], arriving @ step.T, backward)
            backward /= backward.sum(axis=1, keepdims=True)
    return np.where(live, toxic, 0), both, np.log(scale).sum(axis=0)


def messages(odds: np.ndarray, begin: np.ndarray, used: np.ndarray, number: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each stretch of a text say of the labels of its first and last word.

    Stretches stand in order, ``number`` counting from 0 in each text; they have ``used`` words from ``begin`` in ``odds``.
    """
    before, after = np.ones((len(begin), 2)), np.ones((len(begin), 2))
    order = np.argsort(number, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(number))[:-1]) if len(number) else []
    if len(levels) < 2:
        return before, after
    # Each stretch as one matrix, from the label of its first word to that of its last.
    chain = np.zeros((len(begin), 2, 2))
    long = np.flatnonzero((number > 0) | (np.append(number[1:], 0) > 0))
    for at in range(0, len(long), 4096):
        part = long[at : at + 4096]
        local, step = potentials(odds[np.minimum(begin[part, None] + np.arange(STRETCH), len(odds) - 1)], move)
        whole = local[:, 0, None, :] * np.eye(2)
        for t in range(1, STRETCH):
            longer = (whole.reshape(-1, 2) @ step).reshape(-1, 2, 2) * local[:, t, None, :]
            whole = np.where((t < used[part])[:, None, None], longer / longer.sum(axis=(1, 2), keepdims=True), whole)
        chain[part] = whole
    for level in levels[1:]:
        told = np.einsum("ri,rij->rj", before[level - 1], chain[level - 1]) @ step
        before[level] = told / told.sum(axis=1, keepdims=True)
    for level in levels[:0:-1]:
        told = np.einsum("rij,rj->ri", chain[level], after[level]) @ step.T
        after[level - 1] = told / told.sum(axis=1, keepdims=True)
    return before, after


@dataclass
class ToxicityModel:
    weights: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


class WordWeights(dict):
    """The model's toxic weight of each word form, worked out when first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = float(sum(self.weights[place(f)] for f in forms(word)))
        return value


def tag(model: ToxicityModel, weights: WordWeights, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Evidence of each text (log odds of its most toxic word) and the numbers of its toxic words."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    odds = np.fromiter((weights[x] for w in words for x in w), float, counts.sum())
    stretches = -(-counts // STRETCH)
    text = np.repeat(np.arange(len(texts)), stretches)
    number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = (np.cumsum(counts) - counts)[text] + number * STRETCH
    used = np.minimum(STRETCH, counts[text] - number * STRETCH)
    before, after = messages(odds, begin, used, number, model.move)
    evidence, holder, places = np.full(len(texts), -15.0), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(text), 4096):
        part = slice(at, at + 4096)
        index = np.minimum(begin[part, None] + np.arange(STRETCH), len(odds) - 1)
        toxic, _, _ = marginals(odds[index], used[part], model.move, before[part], after[part])
        most = np.clip(toxic.max(axis=1), 1e-6, 1 - 1e-6)
        np.maximum.at(evidence, text[part], np.log(most / (1 - most)))
        row, column = np.nonzero(toxic >= 0.5)
        holder.append(text[at + row])
        places.append(number[at + row] * STRETCH + column)
    # Texts and their words were gone through in order.
    ends = np.searchsorted(np.concatenate(holder), np.arange(1, len(texts) + 1))
    return evidence, np.split(np.concatenate(places), ends)[: len(texts)]


def fit(
    texts: pd.DataFrame, epochs: int = 25, seed: int = 5, toxic_windows: int = TOXIC_WINDOWS, other_windows: int = OTHER_WINDOWS
) -> ToxicityModel:
    """Train on rows (text: bytes, toxic: 0 or 1). Without both labels every text scores near the only one seen.

    The field is fitted to windows of 16 words: around up to ``toxic_windows`` toxic words of each text, wherever
    they stand, and at ``other_windows`` random places.
    """
    texts = texts.sort_values(["toxic", "text"]).reset_index(drop=True)
    model = ToxicityModel(np.zeros(FEATURES), np.zeros((2, 2)))
    label = texts.toxic.to_numpy(np.int64)
    if len(set(label)) < 2:
        model.slope, model.offset = 0.0, 4.0 if len(label) and label[0] else -4.0
        return model
    words = [t.split() for t in texts.text]
    known = {w: forms(w) for k in np.flatnonzero(label == 1) for w in set(words[k])}
    toxic = Counter(f for k in np.flatnonzero(label == 1) for f in {f for w in set(words[k]) for f in known[w]})
    enough = np.log(2 * len(toxic) / BY_CHANCE) / -np.log(label.mean())
    toxic = {f: n for f, n in toxic.items() if n >= enough}
    clean = Counter(f for k in np.flatnonzero(label == 0) for f in {f for w in set(words[k]) for f in forms(w) if f in toxic})
    balance = (label == 0).sum() / (label == 1).sum()
    strong = {f for f, n in toxic.items() if n * balance >= TOXIC_SHARE * (clean[f] + n * balance)}
    toxic_word = {w for w, f in known.items() if not strong.isdisjoint(f)}
    del known
    rng = np.random.default_rng(seed)
    rows, tags = [], []
    for k, ws in enumerate(words):
        own = np.array([label[k] == 1 and w in toxic_word for w in ws], bool)
        around = rng.permutation(np.flatnonzero(own))[:toxic_windows]
        begins = {max(0, int(x) - int(rng.integers(16))) for x in around} | {int(rng.integers(max(1, len(ws) - 15))) for _ in range(other_windows)}
        for b in sorted(begins):
            if len(ws) > b:
                rows.append(ws[b : b + 16])
                tags.append(own[b : b + 16])
    used = np.array([len(r) for r in rows])
    features = {w: [place(f) for f in forms(w)] for w in {w for r in rows for w in r}}
    index = np.zeros((len(rows), 16, 5), np.int64)
    held, gold = np.zeros((len(rows), 16, 5), bool), np.zeros((len(rows), 16))
    for k, (r, own) in enumerate(zip(rows, tags, strict=True)):
        gold[k, : len(r)] = own
        for t, w in enumerate(r):
            index[k, t, : len(features[w])] = features[w]
            held[k, t, : len(features[w])] = True
    squares, move_squares = np.full(FEATURES, 1e-2), np.full((2, 2), 1e-2)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), len(rows) // 512 + 1):
            i, h, y, n = index[batch], held[batch], gold[batch], used[batch]
            toxic, pairs, _ = marginals((model.weights[i] * h).sum(axis=2), n, model.move)
            live = np.arange(16) < n[:, None]
            wrong = (y - toxic) * live
            slope = np.bincount(i[h], np.broadcast_to(wrong[:, :, None], i.shape)[h], FEATURES) - 1e-4 * model.weights
            squares += slope**2
            model.weights += 0.5 * slope / np.sqrt(squares)
            after = live[:, 1:]
            now, then = y[:, :-1][after].astype(int), y[:, 1:][after].astype(int)
            change = np.bincount(now * 2 + then, minlength=4).reshape(2, 2) - pairs - 1e-2 * model.move
            move_squares += change**2
            model.move += 0.1 * change / np.sqrt(move_squares)
    calibrate(model, tag(model, WordWeights(model), list(texts.text))[0], label)
    return model


def calibrate(model: ToxicityModel, evidence: np.ndarray, label: np.ndarray) -> None:
    """Fit the logistic curve from evidence to the label of the text."""
    model.slope, model.offset = 0.5, 0.0
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    for _ in range(50):
        p = model.score(evidence)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        change = np.linalg.solve(bend, x.T @ (label - p) - 1e-2 * np.array([model.slope, model.offset]))
        change = np.clip(change, -1, 1)
        model.slope, model.offset = model.slope + change[0], model.offset + change[1]


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, toxic_windows: int = TOXIC_WINDOWS, other_windows: int = OTHER_WINDOWS
) -> ToxicityModel:
    """Fit on about ``per_label`` texts of each label, none of them held out. Both tables are keyed by ``doc_id``.

    ``toxic_windows`` and ``other_windows`` say how much of each text is used, as in ``fit``.
    """
    rows = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # At most a few thousand ids, so they travel to the texts.
    chosen = labelled_sample(rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic", per_label, F.col("doc_id"))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return fit(texts.select(F.col("text").cast("binary").alias("text"), "toxic").toPandas(), toxic_windows=toxic_windows, other_windows=other_windows)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, score, spans), one per row of ``docs``.

    ``spans`` are the (start, end) of toxic words in bytes of UTF-8, end exclusive, neighbours joined.
    NULL and empty texts have no spans and the lowest score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = WordWeights(model)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [x or b"" for x in part.column(1).to_pylist()]
                evidence, found = tag(model, weights, texts)
                spans = [_places(t, f) for t, f in zip(texts, found, strict=True)]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(evidence)), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def _places(text: bytes, numbers: np.ndarray) -> list[dict[str, int]]:
    if not len(numbers):
        return []
    spans: list[dict[str, int]] = []
    wanted, last = set(numbers.tolist()), -2
    for k, m in enumerate(WORD.finditer(text)):
        if k in wanted:
            if k == last + 1:
                spans[-1]["end"] = m.end()
            else:
                spans.append({"start": m.start(), "end": m.end()})
            last = k
    return spans


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every stored document, with the offending spans."""
    docs = corpus_table(spark, data_dir, "documents")
    scored = score_texts(docs, train(docs, corpus_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans"
    )
