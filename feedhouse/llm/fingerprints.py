"""Document fingerprints from closed syncmers of words.

A run of ``K`` words (characters, where a script has no spaces) is kept as an anchor when the smallest hash among its inner runs of ``S`` words
lies at its first or last place. Whether a run is kept depends on its own words alone, so a passage
gives the same anchors in every document that holds it, wherever it stands. A fingerprint has all
anchors of the text with their positions. Two fingerprints are compared by anchors in line: an anchor,
the one after it and the distance between them count together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.common import let, row_key, text_of

K, S = 5, 2
# Scripts written without spaces between words: each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
BUCKET_BYTES = 16 << 20


def syncmers(text: Column) -> Column:
    """array<struct<at, anchor>>: word position and 32-bit value of every closed syncmer.

    A text without any, as one of fewer than ``K`` words, has one anchor: the hash of its words.
    """
    def anchors(words):
        inner = F.transform(F.sequence(F.lit(0), F.size(words) - S),
                            lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(S)]))

        def closed(h):
            last = K - S
            edge = lambda i: F.least(F.get(h, i), F.get(h, i + last))
            middle = lambda i: F.least(*[F.get(h, i + j) for j in range(1, last)])
            value = lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(0, last, S)], F.get(h, i + last))
            kept = F.filter(F.sequence(F.lit(0), F.size(words) - K), lambda i: edge(i) <= middle(i))
            return F.transform(kept, lambda i: F.struct(i.alias("at"), value(i).bitwiseAND(0xFFFFFFFF).alias("anchor")))

        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(words).bitwiseAND(0xFFFFFFFF).alias("anchor")))
        found = F.when(F.size(words) >= K, let(inner, closed))
        return let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), anchors)


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the steps from anchor to anchor that two texts have in common; a, b: see ``syncmers``."""
    def steps(prints):
        step = lambda s, i: F.xxhash64(s["anchor"], F.get(prints, i + 1)["at"] - s["at"], F.get(prints, i + 1)["anchor"])
        return F.array_distinct(F.transform(prints, step))

    both = F.struct(let(a, steps).alias("a"), let(b, steps).alias("b"))
    return let(both, lambda s: let(F.size(F.array_intersect(s["a"], s["b"])),
                                   lambda n: n / (F.size(s["a"]) + F.size(s["b"]) - n)))


def as_text(prints: Column) -> Column:
    """The fingerprint as a string: for each anchor 8 hexadecimal digits, then its distance from the one before.

    Among any ``K - S`` neighbouring runs one is an anchor, so the distance has one digit.
    """
    before = lambda i: F.when(i > 0, F.get(prints, i - 1)["at"]).otherwise(0)
    return F.array_join(F.transform(prints, lambda s, i: F.concat(F.lpad(F.lower(F.hex(s["anchor"])), 8, "0"),
                                                                  (s["at"] - before(i)).cast("string"))), "")


def with_next(docs: DataFrame, columns: dict[str, Column], spread: int | None = None) -> DataFrame:
    """(doc_id, *columns, next_*): each document beside the next one in ascending doc_id.

    The last document is followed by the first. Documents with the same id follow by the hash of
    their text, a missing id comes first. A first pass over ids and hashes cuts the order into
    ranges; then one shuffle brings each range together, with a copy of the row that starts the
    next one, and no task sees more than its range.
    """
    spark = docs.sparkSession
    at = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("_id"), row_key().alias("_key")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = spread or max(math.ceil(size / BUCKET_BYTES), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    starts = (docs.select(*at).repartitionByRange(spread, "_id", "_key")
              .groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("_id", "_key")).alias("first")))
    firsts = sorted((r["first"]["_id"], r["first"]["_key"]) for r in starts.collect())
    if not firsts:
        firsts = [(0, 0)]
    ids = F.lit([i for i, _ in firsts]).cast("array<bigint>")
    keys = F.lit([k for _, k in firsts]).cast("array<bigint>")
    steps = F.lit([1 << b for b in reversed(range(len(firsts).bit_length()))])

    def search(low, step):
        there = low + step
        before = (F.get(ids, there) < F.col("_id")) | ((F.get(ids, there) == F.col("_id"))
                                                       & (F.get(keys, there) <= F.col("_key")))
        return F.when((there < len(firsts)) & before, there).otherwise(low)

    rows = (docs.select("doc_id", *at, *[c.alias(n) for n, c in columns.items()])
            .withColumn("_part", F.aggregate(steps, F.lit(0), search)))
    first = (F.get(ids, F.col("_part")) == F.col("_id")) & (F.get(keys, F.col("_part")) == F.col("_key"))
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_part") - 1, F.lit(len(firsts))).alias("part"), F.lit(True).alias("guest"))
    rows = rows.withColumn("_place", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.part").orderBy("_place.guest", "_id", "_key")
    return (rows.select("*", *[F.lead(n).over(order).alias(f"next_{n}") for n in columns])
            .where(~F.col("_place.guest"))
            .select("doc_id", *columns, *[f"next_{n}" for n in columns]))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The edited copy replaces the last half of the text by the start of the next document. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A
    missing text counts as empty; repeated rows give repeated results; an empty table an empty one.
    """
    rows = with_next(docs, {"text": text_of()})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))

    def results(own):
        return let(edited, lambda text: let(syncmers(text), lambda other: F.struct(
            F.sha2(text, 256).alias("edited_sha256"), as_text(own).alias("fingerprint"),
            as_text(other).alias("edited_fingerprint"), likeness(own, other).alias("near_edited"),
            likeness(own, syncmers(F.col("next_text"))).alias("near_next"))))

    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                       let(syncmers(F.col("text")), results).alias("found"))
    return rows.select("doc_id", "n_chars", "found.*")
