"""Find benchmark passages in documents, also with their numbers and names exchanged.

Every text becomes a template: numbers, units and names turn into typed placeholders. Windows of
template tokens are hashed and joined between documents and benchmark. Where windows of one item line
up in a document, the values behind the placeholders must agree: one value of the item always stands
for one value of the document. Enough consistent windows mark the document.

Whether the capitalised word that opens a sentence is a name cannot be seen. So there are two templates,
one that keeps these words and one that takes them for names, and either can find an item.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import row_key, text_of
from feedhouse.session import stored

WINDOW = 8          # template tokens; items of 5 to 7 tokens are one window of their own length
SHORTEST_ITEM = 5
SHARE = 0.5         # part of an item's windows that marks a document
STRETCH = 13        # words in one piece that mark it whatever the item's length
LONG_RUN = 25       # windows that mark it also when they are not in one piece
FILTER_BITS = 20    # size of the filter that spares documents most of the join
PROBES = (0, 20)    # the bits of a window's hash from which the filter is asked
CACHED_TOKENS = 400_000

# Words that count as units when a number stands before them.
UNITS = set("""mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hrs ms day days week weeks month months
year years hour hours minute minutes second seconds mile miles meter meters metre metres foot feet inch inches gram
grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons percent % dollar dollars
euro euros cent cents degree degrees""".split())

_END, _CAPITAL, _NUMBER, _UNIT = 1, 2, 4, 8
_STRIP = "\"'()[]{}<>,;:.!?"


class _Codes(dict):
    """Token -> (60-bit hash of its bare lower-case form) << 4 | what the token is."""

    def __missing__(self, token: str) -> int:
        bare = token.strip(_STRIP) or token
        low = bare.lower()
        kind = _END * (token.rstrip("\"')]}")[-1:] in tuple(".!?:")) | _CAPITAL * bare[:1].isupper()
        kind |= _NUMBER * (not bare.isalpha() and any(c.isdigit() for c in bare)) | _UNIT * (low in UNITS)
        code = xxhash.xxh3_64_intdigest(low.encode("utf-8", "surrogatepass")) >> 4 << 4 | kind
        if len(self) >= CACHED_TOKENS:
            self.clear()
        self[token] = code
        return code


def _templates(tokens: list[str], codes: _Codes) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(token hashes, [(the same with placeholders, which places are placeholders)]).

    The first template keeps capitalised words that open a sentence, the second takes them for names.
    """
    code = np.fromiter(map(codes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    kind = (code & np.uint64(15)).astype(np.uint8)
    before = np.concatenate([[_END], kind[:-1]])
    number = (kind & _NUMBER) > 0
    unit = ((kind & _UNIT) > 0) & ((before & _NUMBER) > 0) & ~number
    capital = ((kind & _CAPITAL) > 0) & ~number
    words = code >> np.uint64(4)
    templates = []
    for name in (capital & ((before & _END) == 0), capital):
        hashes = words.copy()
        hashes[number], hashes[unit], hashes[name] = 1, 2, 3
        templates.append((hashes, number | name | unit))
    return words, templates


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every window of ``width`` tokens."""
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[j:j + n]
    return total ^ total >> np.uint64(32)  # the filter looks at the low bits


def _windows(words: np.ndarray, hashes: np.ndarray, slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all windows, which of them are templates).

    A window with more placeholders than words would fit too many texts; its real words are hashed instead.
    """
    if len(words) < width:
        return np.empty(0, np.uint64), np.empty(0, bool)
    open_slots = np.concatenate([[0], np.cumsum(slots)])
    template = open_slots[width:] - open_slots[:-width] <= width // 2
    found = _rolled(hashes, width)
    if not template.all():
        found = np.where(template, found, _rolled(words, width))
    return found, template


def _window_rows(widths: list[int], allowed: np.ndarray | None, whole_items: bool):
    """A function for mapInPandas from (id, text) to rows of ``_ROWS``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                tokens = text.split()
                if len(tokens) < SHORTEST_ITEM:
                    continue
                words, both = _templates(tokens, codes)
                widths_here = [min(WINDOW, len(tokens))] if whole_items else widths
                for width, (names, (hashes, slots)) in itertools.product(widths_here, enumerate(both)):
                    if names and width < WINDOW:  # too few words to tell a renamed item from a common phrase
                        continue
                    found, template = _windows(words, hashes, slots, width)
                    found = found ^ np.uint64(names * 0x5851F42D4C957F2D)
                    total, templates = len(found), int(template.sum())
                    starts = np.arange(total)
                    if allowed is not None:
                        probes = [(found >> np.uint64(p) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) for p in PROBES]
                        starts = np.flatnonzero(allowed[probes[0]] & allowed[probes[1]])
                    for s, h, t in zip(starts.tolist(), found[starts].astype(np.int64).tolist(), template[starts].tolist()):
                        values = [tokens[k].strip(_STRIP) for k in range(s, s + width) if slots[k]]
                        rows.append((key, names, s, t, total, templates, h, values))
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=_COLUMNS)
    return run


# One row per window: which template made it (1: openers are names), its place, whether it has placeholders'
# hashes or real words, and how many windows of all and of the former kind the text has.
_ROWS = "id bigint, names int, at int, template boolean, total int, templates int, window bigint, slots array<string>"
_COLUMNS = [column.split()[0] for column in _ROWS.split(", ")]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, key, item_id, share): documents that hold a benchmark item, and how much of it.

    docs: doc_id, text; benchmark: item_id, text. share is the part of the item's windows found in
    consistent places. Documents without an item do not appear. Missing and empty texts hold none,
    items of fewer than five words cannot be told apart from common phrases and are not looked for,
    and repeated rows count as one document. ``key`` identifies the row, see ``row_key``.
    """
    items = (benchmark.where(F.col("text").isNotNull())
             .select(F.col("item_id").cast("bigint").alias("id"), "text").distinct()
             .mapInPandas(_window_rows([], None, True), _ROWS))
    items = stored(items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "names", "template",
                                "total", "templates", "window", F.col("slots").alias("item_slots")))
    # At most 2^FILTER_BITS numbers, however large the benchmark is.
    probes = [F.shiftrightunsigned("window", p).bitwiseAND((1 << FILTER_BITS) - 1).cast("int") for p in PROBES]
    places = items.select(F.explode(F.array(*probes)).alias("p")).distinct()
    allowed = np.zeros(1 << FILTER_BITS, bool)
    allowed[[r.p for r in places.collect()]] = True
    short = benchmark.select(F.size(F.split(F.trim(F.regexp_replace(text_of(), r"\s+", " ")), " ")).alias("n"))
    widths = sorted({WINDOW} | {r.n for r in short.where(F.col("n").between(SHORTEST_ITEM, WINDOW - 1))
                                .distinct().collect()})
    found = (docs.select(row_key().alias("id"), text_of().alias("text"))
             .mapInPandas(_window_rows(widths, allowed, False), _ROWS)
             .select(F.col("id").alias("key"), "at", "window", "slots"))
    lined_up = (found.join(items, "window").where(F.size("slots") == F.size("item_slots"))
                .groupBy("key", "item_id", "names", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.first("total").alias("total"), F.first("templates").alias("templates"),
                     F.collect_set("item_at").alias("places"),
                     F.collect_set(F.when(F.col("template"), F.col("item_at"))).alias("template_places"),
                     F.collect_set(F.when(F.col("slots") == F.col("item_slots"), F.col("item_at"))).alias("copied"),
                     F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"))
                .withColumn("agree", F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots"))))
                .where(F.col("agree") | (F.size("copied") >= LONG_RUN))
                .withColumns({"places": F.array_sort(F.when(F.col("agree"), F.col("places")).otherwise(F.col("copied"))),
                              "template_places": F.when(F.col("agree"), F.col("template_places"))
                              .otherwise(F.array_intersect("template_places", "copied"))}))
    more = STRETCH - WINDOW  # a stretch is a window and this many that follow it one by one
    stretch = F.exists(F.transform("places", lambda p, i: F.get("places", i + more) - p), lambda d: d == more)
    # A window of the item counts once, however often the document repeats it.
    count = lambda places: F.size(F.array_distinct(F.flatten(F.collect_set(F.array_sort(places)))))
    leaks = (lined_up.groupBy("key", "item_id", "names")
             .agg(F.first("total").alias("total"), F.first("templates").alias("templates"),
                  F.max(F.coalesce(stretch, F.lit(False))).alias("stretch"),
                  count("places").alias("n"), count("template_places").alias("n_templates"))
             # Only templates can match where values were exchanged, so their own share counts as well.
             .withColumn("share", F.greatest(F.col("n") / F.col("total"),
                                             F.when(F.col("templates") > 0, F.col("n_templates") / F.col("templates"))))
             .where((F.col("share") >= SHARE) | F.col("stretch") | (F.col("n") >= LONG_RUN))
             .groupBy("key", "item_id").agg(F.max("share").alias("share")))
    ids = docs.select("doc_id", row_key().alias("key"))
    return ids.join(leaks, "key").distinct().select("doc_id", "key", "item_id", "share")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; the others stay as they are."""
    leaks = stored(find_leaks(docs, benchmark).select(F.col("key").alias("_leak")).distinct())
    return docs.join(leaks, row_key() == F.col("_leak"), "left_anti")
