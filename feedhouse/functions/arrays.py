"""List expressions: nested-list flattening and the brace-delimited array text of a database."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedhouse.functions.text import normalize_text

# An element is quoted in array text when it is empty, spells null in any case, or holds ASCII
# whitespace (space, tab, line feed, carriage return, vertical tab, form feed), a comma, a
# brace, a double quote or a backslash.
ARRAY_QUOTE_PATTERN = '[ \\t\\n\\r\\x0B\\f,{}"\\\\]'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_nested(c, data_type) -> Column:
    """Flatten a nested list of any depth in order; strings are trimmed and lower-cased,
    nulls stay in place.

    ``data_type`` is the column's Spark type (``df.schema[name].dataType``); one ``flatten``
    is applied per nesting level. A null inner list counts as one null element, so it is
    replaced by ``[null]`` before flattening (``flatten`` would otherwise null the result).
    """
    c = _col(c)
    depth, t = 0, data_type
    while isinstance(t, ArrayType) and isinstance(t.elementType, ArrayType):
        depth, t = depth + 1, t.elementType
    for _ in range(depth):
        c = F.flatten(F.transform(c, lambda x: F.coalesce(x, F.array(F.lit(None)))))
    return F.transform(c, normalize_text)


def _quote(e: Column) -> Column:
    escaped = F.regexp_replace(e, '(["\\\\])', '\\\\$1')
    needs = (e == "") | (F.lower(e) == "null") | e.rlike(ARRAY_QUOTE_PATTERN)
    return F.when(needs, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(e)


def array_literal(c) -> Column:
    """Format a list as brace-delimited array text: ['a', 'b c'] -> '{a,"b c"}', [] -> '{}'."""
    return F.concat(F.lit("{"), F.array_join(F.transform(_col(c), _quote), ","), F.lit("}"))


def split_array_literal(c) -> Column:
    """Split array text the way a naive reader does: drop one leading and one trailing brace,
    split on every comma and strip double quotes from both ends of each piece. '{}' gives []."""
    text = _col(c)
    inner = text.substr(F.lit(2), F.length(text) - 2)
    pieces = F.split(inner, ",", -1)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.transform(pieces, lambda p: F.btrim(p, F.lit('"'))))
