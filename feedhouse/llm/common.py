"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_of(column: str = "text") -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit key of a document's id and text.

    Exact repeats of a row share it and are treated as one document; rows that only repeat the
    id do not.
    """
    return F.xxhash64(F.col(doc_id), F.col(text).isNull(), F.col(text))


def internal(df: DataFrame, name: str) -> str:
    """A column name for passing use that ``df`` does not have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda the optimiser would otherwise put the whole expression in place of each use,
    and so compute it again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine) -> Column:
    """Each element of an array combined with all before it, as a running sum or maximum.

    ``combine`` must be associative. Every step doubles how far back an element has looked, so n elements take
    log2(n) passes over the array, where an array built element by element would be copied n times.
    """
    distances = F.lit([1 << b for b in range(31)])

    def look_back(acc, distance):
        return F.transform(acc, lambda x, i: F.when(i >= distance, combine(F.get(acc, i - distance), x)).otherwise(x))

    return let(values, lambda v: F.aggregate(F.filter(distances, lambda d: d < F.size(v)), v, look_back))


BLOCK = 4096  # code points of the blocks that a text is read by, since finding a place in it means walking there


def cut_spans(text: Column, spans: Column, mask: str = "") -> Column:
    """``text`` with each span replaced by ``mask``; spans that overlap are cut as one.

    spans: array of structs with start and end (code points, end exclusive), ascending by start.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)

    def cleaned(found):
        def between(start, end):
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(found["blocks"], first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.when(end > start, F.substring(near, start - first * BLOCK + 1, end - start)).otherwise("")

        def piece(s, i):
            done = F.when(i > 0, F.get(found["ends"], i - 1)).otherwise(0)
            fresh = (s["start"] >= done) & (s["end"] > s["start"])
            return F.concat(between(done, s["start"]), F.when(fresh, mask).otherwise(""))

        return F.concat(F.array_join(F.transform(spans, piece), ""),
                        between(F.element_at(found["ends"], -1), F.length(text)))

    return F.when(F.size(spans) > 0, let(F.struct(blocks.alias("blocks"), ends.alias("ends")), cleaned)).otherwise(text)
