"""Record-level extraction: each feed record's title, count and related-title list.

Records are joined to the per-landing dimension (``file_profile``) to learn where the title,
count and tail columns sit in that file; everything else is column expressions. The join key
is (file_id, block of line numbers), so even a landing holding a large share of all records
spreads over many partitions; AQE still broadcasts the dimension when its measured size is
small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import text as T
from feedhouse.operators.audit import distinct_records, loaded_files
from feedhouse.session import stored

FILE_COLUMNS = ["file_id", "file_name", "table_name", "arrived_at", "replaced", "width",
                "title_pos", "count_pos", "tail_pos", "max_line"]

# Records are joined to their landing on (file_id, line block): a landing's row is repeated
# once per block of this many line numbers, so one huge landing is spread over many join
# partitions (and tasks) instead of one, without depending on runtime skew handling.
LINE_BLOCK = 1 << 20


def attach_files(rows: DataFrame, files: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Join records to landing columns (``files`` must carry file_id and max_line)."""
    blocks = files.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor(F.col("max_line") / block))))
    keyed = rows.withColumn("_block", F.floor(F.col("line_no") / block))
    return keyed.join(blocks, ["file_id", "_block"]).drop("_block", "max_line")


def raw_title(cells="cells", position="title_pos"):
    """The raw title cell; null when missing, empty or an NA token."""
    return T.na_to_null(F.get(F.col(cells), F.col(position)))


def raw_count(cells="cells", position="count_pos"):
    """The raw count cell, exactly as delivered (null when the record lacks it)."""
    return F.get(F.col(cells), F.col(position))


def packed_related(cells="cells", positions="tail_pos"):
    """Tail cells in position order, nulls dropped, others trimmed and lower-cased."""
    return F.array_compact(F.transform(F.col(positions), lambda p: T.clean_related(F.get(F.col(cells), p))))


def loaded_records(profile: DataFrame, feed_rows: DataFrame, include_replaced: bool = True,
                   distinct: bool = False) -> DataFrame:
    """Records of loaded landings with the landing's attributes attached.

    ``distinct=True`` removes repeated deliveries first (needed wherever records are counted;
    the staging merge is idempotent and does not need it).
    """
    rows = distinct_records(feed_rows) if distinct else feed_rows.select("file_id", "line_no", "cells")
    files = loaded_files(profile, include_replaced).select(*FILE_COLUMNS)
    return attach_files(rows, files)


def clean_titles(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every distinct raw title cell of loaded landings with its cleaned title and record count."""
    recs = loaded_records(profile, feed_rows)
    counts = (recs.select(raw_title().alias("raw_title"), "file_id", "line_no").distinct()
              .groupBy("raw_title").agg(F.count(F.lit(1)).alias("n_records")))
    return counts.select("raw_title", T.clean_title(F.col("raw_title")).alias("title"), "n_records")


def current_titles(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """(title): distinct cleaned titles, other than 'no data', of the current loaded landings.

    These are exactly the titles staging produces; each distinct raw cell is cleaned once.
    """
    recs = loaded_records(profile, feed_rows, include_replaced=False)
    # Stored, as Spark would otherwise clean every record's cell to filter it before the distinct.
    raw = stored(recs.select(raw_title().alias("raw_title")).distinct())
    return (raw.select(T.clean_title(F.col("raw_title")).alias("title"))
            .where(F.col("title") != T.NO_DATA).distinct())


def pack_related_titles(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per distinct loaded record with its cleaned related-title list."""
    recs = loaded_records(profile, feed_rows, distinct=True)
    return recs.select("file_id", "line_no", packed_related().alias("related"))


def titles_lost_to_cleaning(clean: DataFrame) -> DataFrame:
    """Raw titles that clean to 'no data' or lose non-ASCII letters or digits."""
    raw = F.col("raw_title")
    reason = (F.when(F.col("title") == T.NO_DATA, F.lit("blanked"))
              .when(T.has_non_ascii_letter_or_digit(raw), F.lit("non_ascii_deleted")))
    return (clean.where(raw.isNotNull() & ~raw.isin(T.NA_TOKENS))
            .select("raw_title", "title", reason.alias("reason"), "n_records")
            .where(F.col("reason").isNotNull()))


def cleaned_title_collisions(clean: DataFrame) -> DataFrame:
    """Cleaned titles reached from two or more raw spellings (null counts as one spelling)."""
    return (clean.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_raw"), F.sum("n_records").alias("n_records"))
            .where(F.col("n_raw") >= 2))


def quarantine_bad_records(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Records that cannot load cleanly, one row per record and reason, cells unchanged.

    'long_record' applies to any landing with a header; the other reasons only to loaded
    landings: 'short_record', 'bad_count', 'count_over_int' and 'no_title'.
    """
    cols = ["file_id", "status", "width", "title_pos", "count_pos", "max_line"]
    recs = attach_files(distinct_records(feed_rows), profile.where(F.col("width").isNotNull()).select(*cols))
    n = F.size("cells")
    loaded = F.col("status") == "loaded"
    cnt = raw_count()
    cnt_present = T.na_to_null(cnt).isNotNull()
    parsed = T.parse_whole_number(cnt)
    reasons = F.array(
        F.when(n > F.col("width"), F.lit("long_record")),
        F.when(loaded & (n < F.col("width")), F.lit("short_record")),
        F.when(loaded & cnt_present & parsed.isNull(), F.lit("bad_count")),
        F.when(loaded & ((parsed < -2147483648) | (parsed > 2147483647)), F.lit("count_over_int")),
        F.when(loaded & (T.clean_title(raw_title()) == T.NO_DATA), F.lit("no_title")),
    )
    return (recs.select("file_id", "line_no", "cells", F.explode(F.array_compact(reasons)).alias("reason"))
            .select("file_id", "line_no", "reason", "cells"))
