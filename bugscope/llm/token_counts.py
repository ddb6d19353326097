"""Count the tokens of texts under a byte-level BPE vocabulary.

Most words of a text are whole tokens. Which vocabulary strings encode alone as
exactly one token is settled once, before the scan, by encoding every one of
them; in the scan such words cost one table lookup, and only the others go
through the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bugscope.llm.storage import corpus_table

#: How the vocabulary cuts a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that later editions of Unicode class anew; texts with one take the tokenizer's own path.
UNSETTLED = regex.compile("[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7f1\uab6c\uab6d\U000107bb-\U0001e6ff\U0002b73a-\U0010ffff]")
#: Words beyond the vocabulary whose counts a task remembers; then it starts afresh.
REMEMBERED = 1_000_000
#: Longer texts are read word by word instead of as one list of words.
LIST_CHARS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one word of a text and encode alone as exactly one token."""
    back = {c: b for b, c in byte_letters().items()}
    found = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            word = bytes(back[c] for c in token).decode()
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character, never a word
        if WORDS.fullmatch(word) and len(tokenizer.model.tokenize(token)) == 1:
            found.append(word)
    return found


class WordCounts(dict):
    """Tokens of each word: whole tokens from the start, others merged when first met."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole = tokenizer.model, whole
        self.letters = byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = self[word] = len(self.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))
        return n


class TokenCounter:
    """Counts tokens as the tokenizer's ``encode`` does without adding special tokens.

    The string of a special token inside a text counts as that one token, which is the library's default.
    """

    def __init__(self, definition: str, whole: list[str] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.counts = WordCounts(self.tokenizer, whole_tokens(self.tokenizer) if whole is None else whole)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(self, text: str) -> int:
        if not text.isascii() and UNSETTLED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        return sum(map(self.count_plain, parts)) + len(parts) - 1

    def count_plain(self, text: str) -> int:
        if len(text) <= LIST_CHARS:
            return sum(map(self.counts.__getitem__, WORDS.findall(text)))
        return sum(self.counts[m.group()] for m in WORDS.finditer(text))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens), one per row of ``docs``; a NULL text is an empty one, with no tokens.

    ``tokenizer_file`` is a tokenizer definition in JSON with a byte-level BPE
    model. Only the session's own process reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(Tokenizer.from_str(definition))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition, whole)
        for batch in batches:
            tokens = [counter.count(x.as_py()) if x.is_valid else 0 for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Token count of every stored document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
