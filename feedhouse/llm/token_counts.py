"""Exact token counts without running the tokenizer on every text.

A sentencepiece BPE model never merges across the mark in front of a word or across a line break, so
the count of a text is the sum of the counts of its words. Two tables answer nearly all of them: the
model's own frequent words, encoded once and sent to every task (their number is the model's, not the
corpus's), and a cache in each Python worker for all others. No word is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feedhouse.llm.common import text_of

MARK = "▁"
CACHED_WORDS = 300_000   # about 40 MB a worker; a full cache starts anew
LONGEST_CACHED = 64


class WordLengths(dict):
    """Token counts by word; a word at the start of a later line carries its line break."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word))
        # The mark before a line break is no token of the text; an empty word is a lone mark.
        n = n - 1 if word[:1] == "\n" else max(n, 1)
        if len(word) <= LONGEST_CACHED:
            if len(self) > CACHED_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if text[0] == " " or "  " in text or MARK in text:
            return len(self.tokenizer.encode(text))  # runs of spaces merge with each other
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" ")))


def frequent_words(model: bytes) -> dict[str, int]:
    """Counts of the words that the model's vocabulary holds whole."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size()))
    words = [p[1:] for p in pieces if p[:1] == MARK and len(p) > 1 and MARK not in p[1:]]
    return {w: len(ids) for w, ids in zip(words, tokenizer.encode(words))}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs`` plus n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    The counts are those of the model in ``model_path`` for the whole text, without added tokens. A
    missing or empty text has 0; repeated rows are counted alike; columns of these names are
    replaced. The file is read here and travels with the tasks, so executors need no copy.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    frequent = frequent_words(model)

    @F.pandas_udf(LongType())
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WordLengths(model, frequent)
        for batch in texts:
            yield batch.map(lengths.count).astype("int64")

    added = ("n_bytes", "n_tokens", "over_limit")
    kept = [c for c in docs.columns if c.lower() not in added]
    return (docs.select(*kept, F.octet_length(text_of()).cast("long").alias("n_bytes"),
                        n_tokens(text_of()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
