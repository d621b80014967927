"""Mix sources to target weights through a hypergeometric splitting tree.

The documents of each source are dealt into blocks of about equal word counts. How many block
draws a source gets follows exactly from its target: whole passes over the source, then a part of
one more pass in a permuted block order. A tree then splits the draws of all sources among the
output shards: every node sends a multivariate hypergeometric part of its quotas left and the rest
right, so each shard receives the share of each source that a full random shuffle would give it,
although no row is moved for it. A shard's draws are disjoint stretches of the permuted block
lists; its documents are put in random order locally.

Only the last, partly drawn block of a source is decided document by document, until its documents
meet the remaining words as closely as they can.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.common import internal, let, row_key, text_of
from feedhouse.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32_768       # smallest block
MOST_BLOCKS = 1 << 20      # blocks grow beyond BLOCK_WORDS once the corpus would need more than this
SHARD_WORDS = 1 << 24      # words that one output shard holds, about 100 MB of text
FILLING_STEPS = 8          # the words still missing from a target are at least halved so often
BROADCAST_BLOCKS = 50_000  # below this count the table of blocks is sent to all executors


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def cycled_weights(sizes: DataFrame, cycle=(5, 2, 1)) -> DataFrame:
    """(source, weight): sources in code-point order, null last, take the weights in turn.

    One row per source passes the single ordered window, not one per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (sizes.select("source").distinct()
            .select("source", F.element_at(weights, (place % len(cycle) + 1).cast("int")).alias("weight")))


def source_targets(source_sizes: DataFrame, weights: DataFrame, amount: float, most_passes: int) -> DataFrame:
    """(source, source_size, target): ``amount`` times all words, shared by weight.

    No target passes ``most_passes`` times its source's size; what is over goes to the others by
    weight until none is above. In ascending order of limit / weight the sources at their limit
    come first, so one running sum finds the level at which the rest share.
    """
    weights = weights.select(F.col("source").alias("_of"), "weight")
    rows = (source_sizes.join(weights, F.col("source").eqNullSafe(F.col("_of")))
            .select("source", "source_size", "weight")
            .withColumn("_limit", F.col("source_size") * F.lit(float(most_passes)))
            .withColumn("_level", F.col("_limit") / F.col("weight")))
    everything = Window.partitionBy()
    order = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) * F.lit(float(amount))
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    rows = rows.withColumn("_share", share)
    level = F.min(F.when(F.col("_share") <= F.col("_level"), F.struct("_level", "_share"))).over(everything)["_share"]
    return rows.select("source", "source_size",
                       F.least(F.col("_limit"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
                       .alias("target"))


def _splitting_tree(spark, quotas: list[int], shards: int, seed: int) -> DataFrame:
    """(place, draw, shard): the shard of every block draw; ``place`` indexes ``quotas``.

    Each step of the tree turns a node into two: the draws of every source go one by one to the
    left with probability (free places left) / (draws to come), which is sampling without
    replacement, so the parts are exactly multivariate hypergeometric.
    """
    node = spark.createDataFrame([(0, shards, quotas, [0] * len(quotas))],
                                 "first int, shards int, quota array<bigint>, start array<bigint>")
    zero, no_longs = F.lit(0).cast("bigint"), F.array().cast("array<bigint>")
    todo = F.aggregate("quota", zero, lambda a, q: a + q)
    free = F.floor(todo * F.floor(F.col("shards") / 2) / F.col("shards")).cast("bigint")
    state = F.struct(free.alias("free"), todo.alias("todo"), zero.alias("taken"), no_longs.alias("left"))

    def draw(acc, _):
        place = F.pmod(F.xxhash64(F.lit(seed), F.col("first"), F.col("shards"), acc["todo"]), acc["todo"])
        goes = (place < acc["free"]).cast("bigint")
        return F.struct((acc["free"] - goes).alias("free"), (acc["todo"] - 1).alias("todo"),
                        (acc["taken"] + goes).alias("taken"), acc["left"].alias("left"))

    def draw_source(acc, quota):
        steps = F.when(quota > 0, F.sequence(F.lit(1).cast("bigint"), quota)).otherwise(no_longs)
        # Then keep the source's count and start the next source at zero.
        return let(F.aggregate(steps, acc, draw), lambda d: F.struct(
            d["free"].alias("free"), d["todo"].alias("todo"), zero.alias("taken"),
            F.concat(d["left"], F.array(d["taken"])).alias("left")))

    for _ in range(math.ceil(math.log2(shards))):
        split = node.where(F.col("shards") > 1).withColumn("left", F.aggregate("quota", state, draw_source)["left"])
        half = F.floor(F.col("shards") / 2).cast("int")
        children = F.array(
            F.struct(F.col("first"), half.alias("shards"), F.col("left").alias("quota"), F.col("start")),
            F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"),
                     F.zip_with("quota", "left", lambda q, l: q - l).alias("quota"),
                     F.zip_with("start", "left", lambda s, l: s + l).alias("start")))
        node = (split.select(F.explode(children).alias("n")).select("n.*")
                .unionByName(node.where(F.col("shards") == 1)))
    return (node.select(F.col("first").alias("shard"), F.posexplode(F.arrays_zip("quota", "start")).alias("place", "q"))
            .where(F.col("q.quota") > 0)
            .select("place", "shard", F.explode(F.sequence(F.col("q.start"), F.col("q.start") + F.col("q.quota") - 1))
                    .alias("draw")))


def _fill(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with _takes: which documents of a partly drawn block (one a source) fill its ``part`` words.

    Random order decides until a document doesn't fit. What is left is filled from the largest document that fits
    downwards, which at least halves it each time or leaves no document that fits.
    """
    source = Window.partitionBy("place")
    ties = [F.xxhash64(F.lit(seed), F.col("key")), F.col("key")]
    rows = rows.withColumns({"_takes": F.lit(False), "_left": F.col("part").cast("bigint")})
    for order in [source.orderBy(*ties)] + [source.orderBy(F.desc("size"), *ties)] * FILLING_STEPS:
        fits = ~F.col("_takes") & (F.col("size") <= F.col("_left"))
        until = F.sum(F.when(fits, F.col("size"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
        rows = (rows.withColumn("_now", fits & (until <= F.col("_left")))
                .withColumn("_left", F.col("_left") - F.coalesce(F.sum(F.when(F.col("_now"), F.col("size"))).over(source), F.lit(0)))
                .withColumn("_takes", F.col("_takes") | F.col("_now")))
    # One more document may come closer to the target from above.
    nth = F.row_number().over(source.orderBy("_takes", "size", *ties))
    closer = (nth == 1) & ~F.col("_takes") & (F.col("size") < 2 * F.col("_left"))
    return rows.withColumn("_takes", F.col("_takes") | closer).drop("_now", "_left")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, amount: float = 1.5, most_passes: int = 2,
                seed: int = 17, sizes_only: bool = False) -> DataFrame:
    """``docs`` with the words each document gives to the mix and the shards that take it.

    docs: doc_id, text, source and any other columns. weights: (source, weight > 0), by default
    5, 2, 1 in turn. The result keeps every row and adds size and source_size (words), target
    (words wanted from the source), taken (words the mix takes from the document, repeats counted)
    and shards (one entry for each copy taken). With ``sizes_only`` only doc_id, source and the
    added columns come back, and the texts are read once. Columns of these names are replaced.

    A missing text has no words and is never taken; a missing source is a source of its own; exact
    repeats of a row are separate rows of one block. An empty table gives an empty result. The same
    input and seed give the same mix.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "taken", "shards"]
    kept = ["doc_id", "source"] if sizes_only else [c for c in docs.columns if c.lower() not in added]
    with_size = docs.select(F.struct(*kept).alias("doc"), "source", word_count().alias("size"), row_key().alias("key"))
    sizes = stored(with_size if sizes_only else with_size.select("source", "size", "key"))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cycled_weights(sizes) if weights is None else weights
    # One row per source; their number is set by the weights, not by the documents.
    targets = [r for r in source_targets(by_source, weights, amount, most_passes).collect()]
    total = sum(r.source_size for r in targets)
    block_words = max(BLOCK_WORDS, math.ceil(total / MOST_BLOCKS))
    plan = spark.createDataFrame(
        [(i, r.source, r.source_size, r.target, max(1, math.ceil(r.source_size / block_words)))
         for i, r in enumerate(targets)],
        "place int, source string, source_size bigint, target double, blocks bigint")
    in_block = F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.col("blocks")).alias("block")

    def with_blocks(rows: DataFrame) -> DataFrame:
        joined = rows.join(F.broadcast(plan.withColumnRenamed("source", "_of")),
                           F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
        return joined.select("*", in_block).drop("blocks")

    # Words of each block, running over the permuted order of its source's blocks.
    permuted = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 1), F.col("block")), "block")
    whole = F.floor(F.round("target") / F.col("source_size"))
    blocks = (with_blocks(sizes).groupBy("place", "target", "source_size", "block").agg(F.sum("size").alias("words"))
              .where(F.col("source_size") > 0)
              .withColumn("position", F.row_number().over(permuted) - 1)
              .withColumn("until", F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("passes", whole.cast("bigint"))
              .withColumn("rest", (F.round("target") - whole * F.col("source_size")).cast("bigint"))
              .withColumn("part", F.greatest(F.lit(0), F.col("rest") - (F.col("until") - F.col("words"))))
              .withColumn("extra", (F.col("part") > 0).cast("bigint"))
              .withColumn("part", F.when(F.col("part") < F.col("words"), F.col("part"))))
    blocks = stored(blocks.select("place", "block", "position", "passes", "extra", "part"))
    drawn = {r.place: r for r in blocks.groupBy("place").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("passes") + F.col("extra")).alias("draws")).collect()}
    quotas = [int(drawn[i].draws) if i in drawn else 0 for i in range(len(targets))]
    shards = max(1, min(sum(quotas), math.ceil(amount * total / SHARD_WORDS)))
    counts = blocks.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    shard_of = (_splitting_tree(spark, quotas, shards, seed).join(F.broadcast(counts), "place")
                .select("place", (F.col("draw") % F.col("n")).alias("position"),
                        F.floor(F.col("draw") / F.col("n")).alias("pass"), "shard")
                .groupBy("place", "position")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"])
                     .alias("shards")))
    blocks = blocks.join(shard_of, ["place", "position"], "left").select("place", "block", "passes", "part", "shards")
    if sum(int(r.n) for r in drawn.values()) <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    rows = with_blocks(sizes if sizes_only else with_size).join(blocks, ["place", "block"], "left")

    mixed = _fill(rows.where(F.col("part").isNotNull()), seed + 2).unionByName(
        rows.where(F.col("part").isNull()).withColumn("_takes", F.lit(True)))
    copies = F.when(F.col("_takes"), F.col("shards")).otherwise(F.slice("shards", 1, F.col("passes").cast("int")))
    copies = F.when(F.col("size") > 0, F.coalesce(copies, F.array().cast("array<int>"))).otherwise(
        F.array().cast("array<int>"))
    return (mixed.withColumn("shards", copies)
            .select("doc.*", "size", "source_size", "target",
                    (F.col("size") * F.size("shards")).cast("long").alias("taken"),
                    F.col("shards").alias("shards", metadata={"count": shards})))


def write_order(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """One row per copy taken, by shard, the copies of a shard in random order; mixed: see ``mix_sources``."""
    copy = internal(mixed, "_copy")
    rows = mixed.select(*[c for c in mixed.columns if c != "shards"], F.posexplode("shards").alias(copy, "shard"))
    return (rows.repartition(mixed.schema["shards"].metadata["count"], "shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(copy)))
            .drop(copy))
