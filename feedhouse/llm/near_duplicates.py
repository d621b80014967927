"""Group near-duplicate documents with DartMinHash signatures.

A document is a weighted set of runs of ``SHINGLE`` words, the weight being how often a run occurs. In
the plane of weight and rank each element owns a strip as wide as its weight; hashed darts fall on
every strip at the same density, and each dart belongs to one of ``COORDINATES`` coordinates. The
signature keeps the earliest dart of each coordinate. Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and only darts below a threshold of about
ln(COORDINATES) / size are ever thrown, so long documents cost little more than their words.

Documents that agree in a band of coordinates meet in a bucket. Exact copies are one text from the
start. Members of a large bucket are first compared with its leaders, which joins most of them; those
left in other groups are then compared with the whole bucket, block by block. All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import text_of
from feedhouse.operators.graph import connected_components
from feedhouse.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at the similarity of 0.8 meets with probability 0.99995
COORDINATES = BANDS * ROWS
FEW = 8              # members of a bucket that are all compared with each other
LEADERS = 4          # of each larger bucket
BLOCK = 500_000      # elements of the texts that one task compares with as many others
CACHED_WORDS = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def unit_elements(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Hashes of the text's word runs, a run's n-th occurrence as an element of its own.

    The weighted set becomes a plain one with the same similarities. A text of fewer than SHINGLE
    words is one run; one without words is one element that all such texts share.
    """
    words = text.split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1)
    runs = np.full(n, len(h) if len(h) < SHINGLE else SHINGLE, np.uint64)
    for j in range(min(SHINGLE, len(h))):
        runs = _mix(runs * _ODD + h[j:j + n])
    runs.sort()
    new = np.concatenate([[True], runs[1:] != runs[:-1]])
    occurrence = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    return np.where(occurrence == 0, runs, _mix(runs + occurrence.astype(np.uint64) * _ODD))


def dart_signatures(elements: list[np.ndarray]) -> np.ndarray:
    """For each set of elements the earliest dart (its 64-bit id) of each coordinate."""
    sizes = np.array([len(e) for e in elements])
    signatures = np.zeros((len(elements), COORDINATES), np.uint64)
    filled = np.zeros(signatures.shape, bool)
    limits = (np.log(COORDINATES) + 2) * COORDINATES / sizes
    todo = np.arange(len(elements))
    while len(todo):
        owner = np.repeat(todo, sizes[todo])
        active, limit = np.concatenate([elements[i] for i in todo]), limits[owner]
        rank, thrown, ranks, darts, places = np.zeros(len(active)), 0, [], [], []
        while len(active):
            # The gaps between an element's darts are exponential, drawn from its hash.
            steps = max(1, min(64, 4096 // len(active)))
            ids = _mix(active[:, None] + np.arange(thrown + 1, thrown + steps + 1, dtype=np.uint64) * _ODD)
            gaps = -np.log(((_mix(ids) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            at = rank[:, None] + np.cumsum(gaps, axis=1)
            row, column = np.nonzero(at < limit[:, None])
            ids_hit = ids[row, column]
            ranks.append(at[row, column]), darts.append(ids_hit)
            places.append(owner[row] * COORDINATES + (ids_hit % np.uint64(COORDINATES)).astype(np.int64))
            on = at[:, -1] < limit
            active, owner, limit, rank, thrown = active[on], owner[on], limit[on], at[on, -1], thrown + steps
        order = np.argsort(-np.concatenate(ranks))
        place = np.concatenate(places)[order]
        signatures.reshape(-1)[place] = np.concatenate(darts)[order]  # the earliest is written last
        filled.reshape(-1)[place] = True
        todo = todo[~filled[todo].all(axis=1)]
        limits[todo] *= 1.5
    return signatures


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        start = 0
        while start < len(batch):
            ids, elements, held = [], [], 0
            while start < len(batch) and held < 100_000:  # texts are taken together as long as they are short
                units = unit_elements(batch["text"].iat[start], hashes)
                ids.append(batch["id"].iat[start]), elements.append(units)
                held, start = held + len(units), start + 1
            darts = dart_signatures(elements).reshape(len(ids), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(ids), BANDS))
            for j in range(ROWS):
                bands = _mix(bands * _ODD + darts[:, :, j])
            short = [np.unique((e >> np.uint64(32)).astype(np.uint32)).view(np.int32) for e in elements]
            yield pd.DataFrame({"id": ids, "size": [len(e) for e in short], "elements": short,
                                "bands": list(bands.view(np.int64))})


def _sets(ids: DataFrame, sketches: DataFrame) -> DataFrame:
    """(id, e): the elements of the texts in ``ids``, each text once."""
    # Both sides grow with the corpus: never broadcast, whatever their size is today.
    return stored(sketches.select("id", "elements").join(ids.distinct().hint("merge"), "id")
                  .groupBy("id").agg(F.first("elements").alias("e")))


def _similar(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose exact similarity reaches SIMILARITY."""
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), sketches)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("e").alias("ea")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("e").alias("eb")), "b"))
    common = F.size(F.array_intersect("ea", "eb"))
    return (both.select("a", "b", common.alias("c"), (F.size("ea") + F.size("eb")).alias("n"))
            .where(F.col("c") >= SIMILARITY * (F.col("n") - F.col("c"))).select("a", "b"))


def similar_texts(sketches: DataFrame) -> DataFrame:
    """(id, group): the texts that share a bucket with others, with the smallest id of their group.

    Among many variants of one text, the least changed ones are close to most others, and they share
    buckets with most. So each bucket of more than FEW members, split into LEADERS parts, is led by the
    members with the most company in all their buckets, and every member is compared with these leaders.
    What the leaders do not join is left to ``_missed_links``.
    """
    members = stored(sketches.select("id", "size", F.explode("bands").alias("bucket"))
                     .groupBy("bucket", "id").agg(F.first("size").alias("size")))
    crowd = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = stored(members.join(crowd, "bucket"))
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    rank = F.struct("company", F.xxhash64("id").alias("h"), "id", "size")
    part = F.when(F.col("n") <= FEW, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(LEADERS)))
    leaders = (shared.join(company, "id").groupBy("bucket", part.alias("part"))
               .agg(F.max(rank).alias("l")).select("bucket", F.col("l.id").alias("b"), F.col("l.size").alias("size_b")))
    smaller, larger = F.least("size", "size_b"), F.greatest("size", "size_b")
    pairs = stored(shared.join(leaders, "bucket")
                   .where((F.col("id") != F.col("b")) & (smaller >= SIMILARITY * larger))
                   .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    groups = stored(_groups(company.select("id"), stored(_similar(pairs, sketches))))
    missed = stored(_missed_links(shared.where(F.col("n") > FEW), groups, sketches))
    if missed.isEmpty():
        return groups
    joined = _groups(missed.select(F.explode(F.array("a", "b")).alias("id")).distinct(), missed)
    return (groups.join(joined.toDF("group", "joined"), "group", "left")
            .select("id", F.coalesce("joined", "group").alias("group")))


def _missed_links(shared: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b): groups with similar texts in one bucket.

    In a bucket of several groups, every text outside its largest group is compared with all members.
    Texts are dealt to blocks of about BLOCK elements, and a task compares one block with another, so
    no task holds a whole bucket and no pair becomes a row. The work grows with the texts outside
    times the bucket's size.
    """
    placed = stored(shared.join(groups, "id"))
    split = (placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("elements"))
             .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                                    F.ceil(F.sum("elements") / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("groups"))
             .where(F.col("groups") > 1).drop("groups"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    as_member = F.transform(others, lambda o: F.struct(o.alias("asking"), F.col("block").alias("asked"), F.lit(False).alias("asks")))
    as_asker = F.transform(others, lambda o: F.struct(F.col("block").alias("asking"), o.alias("asked"), F.lit(True).alias("asks")))
    cells = (placed.join(split, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .select("bucket", "id", "group", F.explode(
                 F.when(F.col("group") == F.col("main"), as_member).otherwise(F.concat(as_member, as_asker))).alias("cell"))
             .select("bucket", "id", "group", "cell.*"))
    cells = stored(cells)
    return (cells.join(_sets(cells.select("id"), sketches), "id").groupBy("bucket", "asking", "asked")
            .applyInPandas(_links_of_cell, "a bigint, b bigint").distinct())


def _links_of_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """The pairs of groups that a similar pair of an asking and an asked text joins."""
    asking, asked = cell[cell["asks"]], cell[~cell["asks"]]
    links = set()
    if len(asking) and len(asked):
        known, codes = np.unique(np.concatenate(asked["e"].to_list()), return_inverse=True)
        sizes = asked["e"].map(len).to_numpy()
        starts, groups = np.cumsum(sizes) - sizes, asked["group"].to_numpy()
        mine = np.zeros(len(known), np.int32)
        for group, elements in zip(asking["group"], asking["e"]):
            at = np.minimum(np.searchsorted(known, elements), len(known) - 1)
            at = at[known[at] == elements]
            mine[at] = 1
            common = np.add.reduceat(mine[codes], starts)
            mine[at] = 0
            near = (common >= SIMILARITY * (sizes + len(elements) - common)) & (groups != group)
            links.update((min(group, g), max(group, g)) for g in np.unique(groups[near]))
    return pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")


def _groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(ids.withColumnRenamed("id", "title"), links.toDF("src", "dst"))
    return found.select(F.col("title").alias("id"), F.col("component").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, group_key, group_id, group_size): one row for each row of ``docs``.

    Documents are in one group when a chain of near duplicates (similarity of 0.8 or more over runs of
    five words) or exact copies joins them; group_id is the group's lowest doc_id, null if no member
    has one, and group_size counts its rows. A document without duplicates is a group of its own.
    Missing and empty texts are copies of each other. text_id is a hash of the text, group_key the
    lowest text_id of the group.
    """
    rows = docs.select("doc_id", F.xxhash64(text_of()).alias("text_id"), text_of().alias("text"))
    sketches = stored(rows.select(F.col("text_id").alias("id"), "text").mapInPandas(
        _sketches, "id bigint, size int, elements array<int>, bands array<bigint>"))
    copies = rows.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    linked = similar_texts(sketches).withColumnRenamed("id", "text_id")
    texts = stored(copies.join(linked, "text_id", "left")
                   .withColumn("group_key", F.coalesce("group", "text_id")).drop("group"))
    groups = texts.groupBy("group_key").agg(F.min("first").alias("group_id"), F.sum("n").alias("group_size"))
    found = texts.select("text_id", "group_key").join(groups, "group_key")
    return (rows.select("doc_id", "text_id").join(found, "text_id")
            .select("doc_id", "text_id", "group_key", "group_id", "group_size"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the lowest doc_id.

    Among rows that share this id the one with the lowest text hash stays, and of exact repeats of it
    one row; a missing id comes last.
    """
    copies = (near_duplicate_groups(docs).where(F.col("group_size") > 1)
              .groupBy("group_key", "doc_id", "text_id").agg(F.count(F.lit(1)).alias("repeats")))
    copies = stored(copies.withColumn("place", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_id")))
    first = copies.groupBy("group_key").agg(F.min("place").alias("first"))
    fate = (copies.join(first, "group_key")
            .select(F.col("text_id").alias("copy_text"), F.col("doc_id").alias("copy_of"), "repeats",
                    (F.col("place") == F.col("first")).alias("stays")))
    rows = (docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(text_of()).alias("text_id"))
            .join(fate, (F.col("text_id") == F.col("copy_text")) & F.col("doc.doc_id").eqNullSafe(F.col("copy_of")),
                  "left"))
    single = rows.where(F.col("stays").isNull() | (F.col("stays") & (F.col("repeats") == 1)))
    repeated = rows.where(F.col("stays") & (F.col("repeats") > 1)).dropDuplicates(["copy_of", "copy_text"])
    return single.select("doc.*").unionByName(repeated.select("doc.*"))
