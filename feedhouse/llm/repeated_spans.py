"""Remove passages that an earlier document already holds.

Runs of consecutive sentences slide over every text: from each sentence forwards, and up to each
sentence backwards, the shortest run of at least ``RUN_WORDS`` words. The hashes of all runs meet in
one grouping; every sentence inside a run that is not its first occurrence is cut. As a run depends on
its own sentences alone, a shared passage gives the same runs wherever it stands.

Passages that start or end inside a sentence are found by words: every stretch of ``PASSAGE`` words
that occurred before is cut, whatever its sentences. Hashing all stretches would make a row per word, so
anchors are compared first: of ``PASSAGE - ANCHOR + 1`` neighbouring runs of ``ANCHOR`` words the one with
the smallest hash. Equal stretches have equal anchors; only stretches around repeated anchors are hashed.
Anchors deep inside what the sentence runs already cut are left out, so copies of whole texts add nothing.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import cut_spans, row_key, text_of
from feedhouse.session import stored

RUN_WORDS = 20       # least words in a run of two or more sentences
SENTENCE_WORDS = 50  # a sentence of this length is a run by itself
PASSAGE = 51         # words of a repeated stretch that is cut wherever its sentences begin
ANCHOR = 26
TEXT_END = (1 << 31) - 1
CACHED_WORDS = 400_000
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")


def sentence_runs(text: str) -> set[tuple[int, int, int, int, int]]:
    """(hash, start, end, first_word, end_word) of the text's runs; start and end are places in the text.

    end_word is ``TEXT_END`` for a run up to the end of the text.
    """
    spans = [m.span() for m in SENTENCE.finditer(text) if m.end() > m.start()]
    parts = [text[a:b].split() for a, b in spans]
    words = [len(p) for p in parts]
    n = len(spans)
    runs = set()
    last = total = 0
    for first in range(n):  # forwards: last is one past the run that starts at first
        last, total = (first, 0) if last <= first else (last, total)
        while last < n and not _is_run(last - first, total):
            total += words[last]
            last += 1
        if _is_run(last - first, total):
            runs.add((first, last))
        total -= words[first]
    first, total = n, 0
    for last in range(n, 0, -1):  # backwards
        first, total = (last, 0) if first >= last else (first, total)
        while first > 0 and not _is_run(last - first, total):
            first -= 1
            total += words[first]
        if _is_run(last - first, total):
            runs.add((first, last))
        total -= words[last - 1]
    joined = [" ".join(p) for p in parts]
    # A sentence that starts inside a word, as after the point in 3.14, shares that word with the one before.
    shared = [a > 0 and not text[a - 1].isspace() and not text[a].isspace() for a, _ in spans]
    begins = list(itertools.accumulate((w - s for w, s in zip(words, shared)), initial=0))
    begins[-1] = TEXT_END
    return {(xxhash.xxh3_64_intdigest(" ".join(joined[a:b]).encode("utf-8", "surrogatepass")) - (1 << 63),
             spans[a][0], spans[b - 1][1], begins[a], begins[b]) for a, b in runs}


def _is_run(sentences: int, words: int) -> bool:
    return sentences >= 2 and words >= RUN_WORDS or words >= SENTENCE_WORDS


def _run_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["run", "doc_id", "key", "start", "end", "first_word", "end_word"]
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
            rows.extend((h, doc_id, key, *places) for h, *places in sentence_runs(text))
            if len(rows) >= 50_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)


class _WordHashes(dict):
    """Word -> 64-bit hash."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling; the last two parts may overlap."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ a >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b
    return (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors in a text of these word hashes."""
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs, near = _over(words, ANCHOR, _mix), PASSAGE - ANCHOR + 1
    smallest = _over(runs, near, np.minimum)
    # A run is an anchor if it is the smallest of any group it belongs to.
    edge = np.zeros(near - 1, np.uint64)
    at = np.flatnonzero(runs == _over(np.concatenate([edge, smallest, edge]), near, np.maximum))
    return at, runs[at]


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = _WordHashes()
    for batch in batches:
        keys, places, runs = [], [], []
        for key, text in zip(batch["key"], batch["text"]):
            words = text.split()
            at, found = anchors(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
            keys.append(np.full(len(at), key, np.int64)), places.append(at), runs.append(found)
        if keys:
            yield pd.DataFrame({"run": np.concatenate(runs).view(np.int64), "key": np.concatenate(keys),
                                "at": np.concatenate(places).astype(np.int32)})


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the stretches that hold one of the anchors ``places``, each up to the word that follows."""
    codes = _WordHashes()
    for batch in batches:
        parts, size = [], 0
        for doc_id, key, text, places in zip(batch["doc_id"], batch["key"], batch["text"], batch["places"]):
            words = text.split()
            hashes = _over(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), PASSAGE, _mix)
            begins = np.array([m.start() for m in re.finditer(r"\S+", text)] + [len(text)], np.int32)
            wanted = np.zeros(len(hashes) + PASSAGE, np.int32)
            places = np.asarray(places)
            np.add.at(wanted, np.maximum(places - (PASSAGE - ANCHOR), 0), 1)
            np.add.at(wanted, places + 1, -1)
            at = np.flatnonzero(np.cumsum(wanted)[:len(hashes)])
            parts.append((hashes[at].view(np.int64), np.full(len(at), doc_id, np.int64), np.full(len(at), key, np.int64),
                          begins[at], begins[at + PASSAGE]))
            size += len(at)
            if size >= 200_000:
                yield _table(parts)
                parts, size = [], 0
        if parts:
            yield _table(parts)


def _table(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(["run", "doc_id", "key", "start", "end"], map(np.concatenate, zip(*parts)))))


def _again(rows: DataFrame) -> DataFrame:
    """The rows whose run occurs more than once."""
    return rows.join(rows.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run"), "run")


def _joined_up(spans: Column) -> Column:
    """Spans of words, ascending, with those that touch or overlap made one."""
    def add(done, s):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], s["end_word"]).alias("end_word"))
        return (F.when((F.size(done) > 0) & (s["first_word"] <= last["end_word"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(done, F.array(s))))
    return F.aggregate(spans, F.array().cast("array<struct<first_word:int,end_word:int>>"), add)


def _repeated_stretches(rows: DataFrame, cut: DataFrame) -> DataFrame:
    """(doc_id, key, start, end, first) of the stretches of ``PASSAGE`` words that occurred before.

    ``cut`` are sentence runs that go anyway. Whatever lies wholly inside them has an earlier copy that stays.
    """
    found = _again(stored(rows.mapInPandas(_anchor_rows, "run bigint, key bigint, at int")))
    covered = cut.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"))
    covered = covered.select("key", _joined_up(F.col("spans")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["first_word"] <= F.greatest(F.col("at") - (PASSAGE - ANCHOR), F.lit(0)))
                      & (s["end_word"] >= F.col("at") + PASSAGE))
    open_places = stored(found.join(covered, "key", "left").where(~F.coalesce(inside, F.lit(False))).select("run", "key", "at"))
    places = _again(open_places).groupBy("key").agg(F.collect_set("at").alias("places"))
    runs = stored(rows.join(places, "key").select("doc_id", "key", "text", "places")
                  .mapInPandas(_stretch_rows, "run bigint, doc_id bigint, key bigint, start int, end int"))
    # In text that repeats itself a stretch may overlap its own first occurrence, which stays.
    overlaps = (F.col("key") == F.col("first.key")) & (F.col("start") < F.col("first.end"))
    return _later(runs, F.struct("doc_id", "key", "start", "end")).where(~overlaps)


def _later(runs: DataFrame, place: Column) -> DataFrame:
    """The runs that are not the first of their hash, with the place of the first."""
    some = stored(_again(runs))
    first = some.groupBy("run").agg(F.min(place).alias("first"))
    return some.join(first, "run").where(place != F.col("first"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, key, spans, first_docs): what each document repeats, and which documents hold it first.

    The first occurrence of a run is that in the lowest doc_id, then the lowest text hash, then the
    first place. Repeated rows count as one document; missing and empty texts repeat nothing.
    """
    # A missing id sorts before all others.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc_id"),
                       row_key().alias("key"), text_of().alias("text"))
    runs = stored(rows.mapInPandas(_run_rows, "run bigint, doc_id bigint, key bigint, start int, end int, "
                                              "first_word int, end_word int"))
    columns = ["doc_id", "key", "start", "end", F.col("first.doc_id").alias("first_doc")]
    cut = stored(_later(runs, F.struct("doc_id", "key", "start")).select(*columns, "first_word", "end_word"))
    later = cut.drop("first_word", "end_word").unionByName(_repeated_stretches(rows, cut).select(*columns))
    found = later.groupBy("doc_id", "key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                               F.array_sort(F.collect_set("first_doc")).alias("first_docs"))
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def remove_repeats(docs: DataFrame, changed_only: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from text, plus cut_chars and first_docs.

    first_docs lists the documents that keep the first occurrence of what was cut; it is null where
    nothing was. With ``changed_only`` the untouched documents are left out.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("cut_chars", "first_docs")])
    found = find_repeats(docs).select("key", "spans", "first_docs")
    rows = kept.select(F.struct(*kept.columns).alias("doc"), row_key().alias("key"))
    rows = rows.join(found, "key", "inner" if changed_only else "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(cut_spans(F.col("doc.text"), F.col("spans")))
    rows = rows.select("doc", text.alias("cut"), "first_docs")
    return rows.select(*[F.col("cut").alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`") for c in kept.columns],
                       (F.length(F.coalesce("doc.text", F.lit(""))) - F.length(F.coalesce("cut", F.lit(""))))
                       .alias("cut_chars"), "first_docs")
