"""Identify the language of texts with averaged hashed subword embeddings.

A text is the average of the embeddings of its character sequences, hashed to
a fixed number of rows; a linear softmax layer turns that average into language
probabilities. Both are trained together by stochastic gradient descent. As the
model is linear in the average, scoring needs one small vector per sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm import words
from bugscope.llm.sampling import held_out, labelled_sample
from bugscope.llm.storage import corpus_table, free_name

#: Rows of the embedding table.
ROWS = 1 << 15
#: Lengths in bytes of the sequences looked at; blanks between words take part.
LENGTHS = (2, 3, 4)
EMBEDDING = 16
#: Training texts of each language.
PER_LANGUAGE = 1_500
#: Part of the training texts that calibrates the model instead of fitting it.
CALIBRATION = 0.2
#: Share of right answers that rejection may cost.
REJECTED_RIGHT = 0.001


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the embedding rows of all sequences and the text that each belongs to.

    White space counts as one kind of blank, letters A-Z as lower case.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    letters = words.LOWER[data].astype(np.uint32)
    letters[words.SPACE[data]] = 1
    for n in LENGTHS:
        if len(data) >= n:
            key = np.full(len(data) - n + 1, n, np.uint32)
            for k in range(n):
                key = (key ^ letters[k : len(data) - n + 1 + k]) * np.uint32(0x01000193)
            key ^= key >> np.uint32(15)
            inside = text[: len(key)] == text[n - 1 :]
            yield (key[inside] & np.uint32(ROWS - 1)).astype(np.int32), text[: len(key)][inside]


@dataclass
class LanguageModel:
    """``scores`` holds, for every embedding row, its contribution to each language's logit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = len(offsets) - 1
        total, seen = np.zeros((texts, len(self.languages))), np.zeros(texts)
        for rows, text in subwords(data, offsets):
            seen += np.bincount(text, minlength=texts)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text, self.scores[k][rows], texts)
        return total / np.maximum(seen, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the embedding rows that it uses and their shares; at most ``ROWS`` of them however long it is.

    Both take two bytes each, as the sample that a model is fitted on sits in one process.
    """
    for batch in batches:
        data, offsets = words.text_bytes(batch.column(1))
        rows, shares = [], []
        for _, part, at in words.pieces(data, offsets):
            for low, high in zip(at, at[1:], strict=False):
                counts = np.zeros(ROWS)
                for own, _ in subwords(part[low:high], np.array([0, high - low])):
                    counts += np.bincount(own, minlength=ROWS)
                used = np.flatnonzero(counts)
                rows.append(used.astype(np.uint16).tobytes())
                shares.append((counts[used] / max(counts.sum(), 1)).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), pa.array(shares, pa.binary())], ["label", "rows", "shares"])


def fit(texts: pd.DataFrame, epochs: int = 12, rate: float = 40.0, seed: int = 3) -> LanguageModel:
    """Train on rows (label, rows, shares); without any, the model knows no language."""
    texts = texts.sort_values(["label", "rows"]).reset_index(drop=True)
    languages = sorted(texts.label.unique())
    if not languages:
        return LanguageModel([], np.zeros((0, ROWS), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    label = texts.label.map({x: k for k, x in enumerate(languages)}).to_numpy()
    rows = [np.frombuffer(x, np.uint16) for x in texts.rows]
    shares = [np.frombuffer(x, np.float16) for x in texts.shares]
    table = rng.normal(0, 0.1, (ROWS, EMBEDDING)).astype(np.float32)
    layer, bias = np.zeros((EMBEDDING, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(texts))
    kept = order[: int(len(order) * CALIBRATION)]
    fitted = order[len(kept) :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(fitted):
            share = shares[k].astype(np.float32)
            mean = share @ table[rows[k]]
            wrong = softmax((mean @ layer + bias)[None])[0]
            wrong[label[k]] -= 1
            back = layer @ wrong
            layer -= 0.01 * step * np.outer(mean, wrong)
            bias -= 0.0001 * step * wrong
            table[rows[k]] -= step * share[:, None] * back
    model = LanguageModel(languages, np.ascontiguousarray((table @ layer).T), bias)
    if len(kept):
        logits = np.array([shares[k].astype(np.float32) @ model.scores[:, rows[k]].T for k in kept]) + bias
        calibrate(model, logits, label[kept])
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, label: np.ndarray) -> None:
    """Set the temperature that fits held-back texts best, and the score below which to reject an answer."""
    tried = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(label)), label] + 1e-12).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(loss))])
    best = model.probabilities(logits)
    right = np.sort(best.max(axis=1)[best.argmax(axis=1) == label])
    # Never so high that an answer more likely right than wrong is rejected.
    model.least_score = float(min(right[int(len(right) * REJECTED_RIGHT)], 0.5)) if len(right) else 0.0


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language, none of them held out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("text").isNotNull() & ~held_out(F.col("id")))
    sample = labelled_sample(rows, "label", per_language, F.col("id")).select("label", "text")
    return fit(sample.mapInArrow(text_features, "label string, rows binary, shares binary").toPandas())


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", names: tuple[str, str, str] = ("lang_pred", "score", "rejected")
) -> DataFrame:
    """Add the language, its score and whether it is rejected to every row of ``docs``, under ``names``.

    Texts that are NULL or hold no letter are ``und`` with a score of 0, and
    rejected; so is an answer whose calibrated score is too low to trust. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in names]
    guess = F.struct(F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("score"))
    if model.languages:
        guess = F.pandas_udf(lambda texts: _guess(model, texts), "lang string, score double")(F.col(text_col))
    found = free_name(docs, "_guess")
    rows = docs.select(*docs.columns, guess.alias(found))
    guess = rows[found]
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & guess["lang"].isNotNull()
    return rows.select(
        *[rows[c] for c in kept],
        F.when(known, guess["lang"]).otherwise("und").alias(names[0]),
        F.when(known, guess["score"]).otherwise(0.0).alias(names[1]),
        F.when(known, guess["score"] < model.least_score).otherwise(True).alias(names[2]),
    )


def _guess(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    data, offsets = words.text_bytes(pa.array(texts, pa.large_string(), from_pandas=True))
    logits = [model.logits(part, at) for _, part, at in words.pieces(data, offsets)]
    best = model.probabilities(np.concatenate(logits)) if logits else np.zeros((0, len(model.languages)))
    return pd.DataFrame({"lang": np.array(model.languages, object)[best.argmax(axis=1)], "score": best.max(axis=1)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, with its calibrated probability."""
    docs = corpus_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
