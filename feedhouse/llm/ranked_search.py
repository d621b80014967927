"""Rank documents for many queries at once over an index of compressed posting lists.

``build_index`` deals the documents into shards of bounded size and writes one row per shard: for every
term its documents and frequencies, packed in blocks of ``BLOCK`` postings that carry the largest
frequency and the shortest document among them. ``search`` sends the queries to the shards. A query's
lists are taken by their highest possible score. As soon as the lists that remain cannot lift a document
into the best ``k`` by themselves, they are no longer read through: the documents found so far are
first checked against the maxima of the blocks they fall in, and only blocks that can still matter are
unpacked. Each task keeps the best documents of its shards, and these are merged at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.common import text_of
from feedhouse.session import stored

BLOCK = 128              # postings that are packed together
SHARD_DOCUMENTS = 2048
SHARD_TERMS = 1_000_000  # with repeats; a shard ends when it has as many
ROWS_TOGETHER = 2        # shards that Parquet holds in memory together; by itself it would take a hundred
QUERIES_AT_ONCE = 1000   # sent to the tasks together; more are searched in several passes

# Terms are made of ASCII letters and digits and of everything outside ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_AS_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max

INDEX_SCHEMA = ("ids array<bigint>, sizes binary, n_docs bigint, n_terms bigint, terms array<string>, "
                "lists binary, blocks binary, postings binary")


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, all but a number's last one marked; and where each number ends."""
    size = 1 + sum((values >> 7 * k > 0).astype(np.int64) for k in range(1, 5))
    end = np.cumsum(size)
    packed = np.zeros(end[-1] if len(end) else 0, np.uint8)
    for k in range(size.max(initial=0)):
        longer = np.flatnonzero(size > k)
        packed[end[longer] - size[longer] + k] = (values[longer] >> 7 * k & 127) | np.where(size[longer] > k + 1, 128, 0)
    return packed, end


def _unpack(packed: np.ndarray) -> np.ndarray:
    last = packed < 128
    if last.all():
        return packed.astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    within = np.arange(len(packed)) - np.repeat(starts, np.diff(starts, append=len(packed)))
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * within, starts)


def _shard(ids: list, texts: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    """One index row. ``texts`` holds each document's terms as places in ``terms``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    keys, frequency = np.unique(np.concatenate(texts).astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), sizes),
                                return_counts=True)
    term, doc = np.divmod(keys, len(ids))
    df = np.bincount(term, minlength=len(terms))
    n_blocks = -(-df // BLOCK)
    lists = np.concatenate([[0], np.cumsum(n_blocks)])
    place = np.arange(lists[-1]) - np.repeat(lists[:-1], n_blocks)
    starts = np.repeat(np.cumsum(df) - df, n_blocks) + BLOCK * place
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = doc[starts]
    packed, end = _pack(np.column_stack([gaps, frequency]).ravel())
    counts = np.diff(starts, append=len(doc))
    blocks = np.array([doc[starts], counts, np.maximum.reduceat(frequency, starts) if len(starts) else starts,
                       np.minimum.reduceat(sizes[doc], starts) if len(starts) else starts,
                       end[2 * (starts + counts) - 1] if len(starts) else starts], np.int64)
    row = [[ids], [sizes.tobytes()], [int((sizes > 0).sum())], [int(sizes.sum())], [[t.decode() for t in terms]],
           [np.array([lists[:-1], df]).tobytes()], [blocks.tobytes()], [packed.tobytes()]]
    kinds = [pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.string()), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)],
                                      [c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, n = [], [], 0
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            terms = text.as_py().translate(_AS_TERMS).split()
            ids.append(doc_id)
            texts.append(np.fromiter(map(numbers.__getitem__, terms), np.int32, len(terms)))
            n += len(terms)
            if len(ids) == SHARD_DOCUMENTS or n >= SHARD_TERMS:
                yield _shard(ids, texts, list(numbers))
                ids, texts, n = [], [], 0
                numbers.clear()
    if ids:
        yield _shard(ids, texts, list(numbers))


def build_index(docs: DataFrame) -> DataFrame:
    """The index of (doc_id, text), stored in the checkpoint folder: one row per shard of documents."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().cast("binary").alias("text"))
    return stored(rows.mapInArrow(_index_shards, INDEX_SCHEMA),
                  **{"parquet.block.row.count.limit": ROWS_TOGETHER, "parquet.enable.dictionary": False})


class _Shard:
    """A shard of the index while it is searched; ``wanted`` are the terms of all queries."""

    def __init__(self, row: dict[str, pa.Scalar], wanted: pa.Array, n_docs: int, n_terms: int):
        numbers = lambda name, *shape: np.frombuffer(row[name].as_py(), np.int64).reshape(*shape)
        self.ids = row["ids"].values.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.length = 10 + 90 * numbers("sizes", -1) * n_docs // n_terms
        self.list_of = pc.index_in(wanted, value_set=row["terms"].values).fill_null(-1).to_numpy(zero_copy_only=False)
        self.first_block, df = numbers("lists", 2, -1)
        self.end_block = self.first_block + -(-df // BLOCK)
        self.first_doc, self.counts, frequency, shortest, self.ends = numbers("blocks", 5, -1)
        self.packed = np.frombuffer(row["postings"].as_py(), np.uint8)
        self.bounds = self._impact(frequency, 10 + 90 * shortest * n_docs // n_terms)
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _impact(frequency, length):
        return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)

    def blocks(self, term: int) -> np.ndarray:
        place = self.list_of[term]
        return np.arange(self.first_block[place], self.end_block[place]) if place >= 0 else np.arange(0)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their impact for some blocks of one list."""
        begins = np.where(blocks > 0, self.ends[blocks - 1], 0)
        if blocks[-1] - blocks[0] + 1 == len(blocks):
            packed = self.packed[begins[0]:self.ends[blocks[-1]]]
        else:
            packed = np.concatenate([self.packed[a:b] for a, b in zip(begins, self.ends[blocks])])
        gaps, frequency = _unpack(packed).reshape(-1, 2).T
        counts, docs = self.counts[blocks], np.cumsum(gaps)
        starts = np.cumsum(counts) - counts
        docs = docs - np.repeat(docs[starts] - gaps[starts], counts)
        return docs, self._impact(frequency, self.length[docs])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.read:
            self.read[term] = self.unpack(self.blocks(term))
        return self.read[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of all documents here that may be among the best ``k`` and score ``least`` or more."""
        lists = [(int(w * self.bounds[b].max()), t, w, b) for t, w in zip(terms.tolist(), weights.tolist())
                 if len(b := self.blocks(t))]
        lists.sort(key=lambda x: -x[0])
        rest = np.cumsum([0] + [x[0] for x in reversed(lists)])[::-1].tolist()
        scores = np.zeros(len(self.ids), np.int64)
        n = 0
        # Essential lists: a document that none of those before holds could still be among the best.
        while n < len(lists) and rest[n] >= least:
            _, term, weight, _ = lists[n]
            docs, impact = self.whole_list(term)
            scores[docs] += weight * impact
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            n += 1
        found = np.flatnonzero(scores + rest[n] >= least)
        for i in range(n, len(lists)):
            _, term, weight, blocks = lists[i]
            at = np.searchsorted(self.first_doc[blocks], found, "right") - 1
            bound = np.where(at >= 0, weight * self.bounds[blocks[at]], 0)
            possible = scores[found] + bound + rest[i + 1] >= least
            found, at = found[possible], at[possible]
            if len(needed := np.unique(at[at >= 0])):
                docs, impact = self.read.get(term) or self.unpack(blocks[needed])
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[place] == found, weight * impact[place], 0)
        found = found[scores[found] >= least]
        return scores[found], self.ids[found]


def _weights(index: DataFrame, wanted: list[str], n_docs: int) -> np.ndarray:
    """The weight of each wanted term by the number of documents that hold it."""
    def count(batches):
        terms = pa.array(wanted, pa.string())
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for held, lists in zip(batch.column(0), batch.column(1)):
                df = np.frombuffer(lists.as_py(), np.int64).reshape(2, -1)[1]
                at = pc.index_in(terms, value_set=held.values).fill_null(-1).to_numpy(zero_copy_only=False)
                total += np.where(at >= 0, np.append(df, 0)[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "df"])

    counted = index.select("terms", "lists").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(wanted), np.int64)
    for row in counted.collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["df"] + 1)))
    return weights


def _search_block(index: DataFrame, queries: list[list[str]], k: int, n_docs: int, n_terms: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for every query, by its place in the list."""
    wanted = sorted({t for terms in queries for t in terms})
    number = {t: i for i, t in enumerate(wanted)}
    weights = _weights(index, wanted, n_docs)
    asked = [np.array([i for t in terms if weights[i := number[t]] > 0], np.int64) for terms in queries]

    def search(batches):
        terms = pa.array(wanted, pa.string())
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard({name: batch.column(name)[i] for name in batch.schema.names}, terms, n_docs, n_terms)
                for q, own in enumerate(asked):
                    scores, ids = best[q]
                    more, their = shard.best(own, weights[own], k, int(scores[-1]) if len(scores) == k else 1)
                    scores, ids = np.concatenate([scores, more]), np.concatenate([ids, their])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = scores[order], ids[order]
        query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents above 0 for each item of (item_id, text).

    Rows with the same item_id are one query, also where it is missing. A query without known terms has no
    rows. Equal scores rank by doc_id, a missing one last; repeated documents rank one by one.
    """
    spark = index.sparkSession
    lower = F.translate(text_of(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    items = stored(queries.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
                   .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    kind = f"item_id {queries.schema['item_id'].dataType.simpleString()}"
    result = spark.createDataFrame([], f"{kind}, rank int, doc_id bigint, score bigint")
    passes = math.ceil(items.count() / QUERIES_AT_ONCE) if totals[1] else 0
    for i in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if not block:
            continue
        found = _search_block(index, [row["terms"] for row in block], k, *totals)
        names = spark.createDataFrame([(q, row["item_id"]) for q, row in enumerate(block)], f"query bigint, {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.unionByName(ranked.join(names, "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    return result
