"""Row-level expressions: content hashes in UUID form and JSON export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_text(hex32) -> Column:
    """32 hex digits written 8-4-4-4-12 with hyphens."""
    h = _col(hex32)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def content_uuid(*cols) -> Column:
    """MD5 of the values joined by ',' in UUID form (no version bits changed).

    Commas inside values are not escaped, so ('a,b', 'c') and ('a', 'b,c') share a uuid.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("nan")) for c in cols]
    return uuid_text(F.md5(F.concat_ws(",", *parts)))


def row_json(*cols) -> Column:
    """A JSON object of the given columns with null values written as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
