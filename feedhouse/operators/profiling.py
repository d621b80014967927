"""Profiling and data-quality reports over the feed and the staging rows.

All reports are grouped aggregations whose partial (map-side) stage shrinks the data before
any shuffle; record-level ones work on (file_id, line_no) keys, so a hot landing or a hot title
spreads over many tasks.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import text as T
from feedhouse.operators.audit import LOADED, distinct_records, loaded_files
from feedhouse.operators.records import attach_files, packed_related, raw_count, raw_title
from feedhouse.operators.staging import named_titles
from feedhouse.session import stored


def daily_feed_volume(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per UTC arrival date: landings, loaded landings, their distinct records and titles."""
    micros, a_day = F.unix_micros("arrived_at"), 86_400_000_000
    day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(a_day))) / a_day).cast("int"))
    landings = profile.groupBy(day.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count_if(F.col("status") == LOADED).alias("n_loaded"),
        F.sum(F.when(F.col("status") == LOADED, F.col("n_records")).otherwise(0)).cast("bigint").alias("n_records"))
    files = loaded_files(profile).select("file_id", "arrived_at", "title_pos", "max_line")
    titles = (attach_files(feed_rows.select("file_id", "line_no", "cells"), files)
              .select(day.alias("arrival_date"), T.clean_title(raw_title()).alias("title"))
              .distinct()
              .groupBy("arrival_date").agg(F.count(F.lit(1)).alias("n_titles")))
    return (landings.join(titles, "arrival_date", "left")
            .select("arrival_date", "n_landings", "n_loaded", "n_records",
                    F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles")))


def header_variants(profile: DataFrame) -> DataFrame:
    """Distinct header layouts with how many landings used them and how many loaded."""
    return (profile.where(F.col("header").isNotNull())
            .groupBy("header")
            .agg(F.first("width").cast("int").alias("width"),
                 F.count(F.lit(1)).alias("n_landings"),
                 F.count_if(F.col("status") == LOADED).alias("n_loaded"),
                 F.min("arrived_at").alias("first_arrived_at"))
            .select("header", "width", "n_landings", "n_loaded", "first_arrived_at"))


def duplicate_records(feed_rows: DataFrame) -> DataFrame:
    """(file_id, line_no) keys delivered more than once, and whether all copies are equal.

    Copies are compared by their number of cells and two 64-bit hashes of them, so the cells
    themselves are never shuffled.
    """
    digest = F.struct(F.size("cells").alias("n"), F.xxhash64("cells").alias("h"),
                      F.xxhash64(F.lit("second"), F.concat_ws("\x1f", "cells")).alias("h2"))
    keyed = feed_rows.select("file_id", "line_no", *[digest[k].alias(k) for k in ("n", "h", "h2")])
    same = (F.min("n") == F.max("n")) & (F.min("h") == F.max("h")) & (F.min("h2") == F.max("h2"))
    return (keyed.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"), same.alias("identical"))
            .where(F.col("copies") > 1))


def redelivered_files(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Paths that landed more than once, whether every copy holds the same header and the same
    set of (line_no, cells) records, and the fewest and most records a copy holds.

    Set equality is exact: each distinct record of the path counts the copies holding it, and
    the copies agree when every record is held by all of them.
    """
    per_path = (feed_files.groupBy("path")
                .agg(F.count(F.lit(1)).alias("n_landings"),
                     F.min("arrived_at").alias("first_arrived_at"),
                     F.max("arrived_at").alias("last_arrived_at"),
                     F.count_if(F.col("header").isNull()).alias("_null_headers"),
                     (F.min("header") == F.max("header")).alias("_one_header"))
                .where(F.col("n_landings") > 1))
    copies = feed_files.select("file_id", "path").join(per_path.select("path"), "path")
    of_copies = feed_rows.join(copies.select("file_id"), "file_id", "left_semi")
    records = distinct_records(of_copies).join(copies, "file_id")
    holders = (records.groupBy("path", "line_no", "cells").agg(F.count(F.lit(1)).alias("_holders"))
               .groupBy("path").agg(F.min("_holders").alias("_min_holders")))
    sizes = (copies.join(records.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n")), "file_id", "left")
             .groupBy("path").agg(F.min(F.coalesce("_n", F.lit(0))).alias("n_records_min"),
                                  F.max(F.coalesce("_n", F.lit(0))).alias("n_records_max")))
    same_header = ((F.col("_null_headers") == F.col("n_landings"))
                   | ((F.col("_null_headers") == 0) & F.col("_one_header")))
    same_records = F.coalesce(F.col("_min_holders") == F.col("n_landings"), F.lit(True))
    return (per_path.join(holders, "path", "left").join(sizes, "path")
            .select("path", "n_landings", "first_arrived_at", "last_arrived_at",
                    (same_header & same_records).alias("same_content"),
                    F.col("n_records_min").cast("bigint"), F.col("n_records_max").cast("bigint")))


def title_first_seen(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per cleaned title: the earliest loaded landing holding it and how many landings do."""
    files = loaded_files(profile).select("file_id", "arrived_at", "title_pos", "max_line")
    per_landing = (attach_files(feed_rows.select("file_id", "line_no", "cells"), files)
                   .select(T.clean_title(raw_title()).alias("title"), "file_id", "arrived_at")
                   .distinct())
    first = F.min(F.struct("arrived_at", "file_id"))
    return (per_landing.groupBy("title")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_landings"))
            .select("title", F.col("_first.file_id").alias("first_file_id"),
                    F.col("_first.arrived_at").alias("first_arrived_at"), "n_landings"))


def feed_header_map(profile: DataFrame) -> DataFrame:
    """Each header cell of loaded landings with its normalised name and tail flag."""
    cells = loaded_files(profile).select("file_id", "max_line",
                                         F.posexplode("header").alias("position", "raw_header"))
    return cells.select("file_id", F.col("position").cast("int"), "raw_header", "max_line",
                        T.header_name("raw_header", "position").alias("name"),
                        T.is_tail_header("raw_header").alias("is_tail"))


def _named_columns(profile: DataFrame) -> DataFrame:
    return feed_header_map(profile).where(~F.col("is_tail")).select("file_id", "position", "name", "max_line")


def infer_column_types(profile: DataFrame, feed_rows: DataFrame, by: tuple[str, ...] = ("name",),
                       distinct: bool = True) -> DataFrame:
    """Storage type of every named, non-tail column of each loaded landing.

    'bigint' when every non-null cell is a whole number fitting 64 bits, else 'double' when all
    are decimal numbers, else 'boolean' when all are True/False, else 'string'; a column with
    no value is 'double'. With ``by`` of position and name, columns of equal name are typed apart.
    Without ``distinct`` repeated deliveries are counted as well; they never change a type.
    """
    columns = _named_columns(profile)
    recs = attach_files(distinct_records(feed_rows) if distinct else feed_rows, columns)
    value = T.na_to_null(F.get(F.col("cells"), F.col("position")))
    trimmed = T.trim_whitespace(value)
    cells = recs.select("file_id", *by, value.isNull().alias("is_null"),
                        T.is_whole_number(value).alias("is_int"),
                        T.is_decimal_number(value).alias("is_num"),
                        trimmed.isin("True", "False").alias("is_bool"))
    agg = cells.groupBy("file_id", *by).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if("is_null").alias("n_null"),
        F.count_if(~F.col("is_null") & ~F.col("is_int")).alias("_not_int"),
        F.count_if(~F.col("is_null") & ~F.col("is_num")).alias("_not_num"),
        F.count_if(~F.col("is_null") & ~F.col("is_bool")).alias("_not_bool"))
    data_type = (F.when(F.col("n_null") == F.col("n_cells"), F.lit("double"))
                 .when(F.col("_not_int") == 0, F.lit("bigint"))
                 .when(F.col("_not_num") == 0, F.lit("double"))
                 .when(F.col("_not_bool") == 0, F.lit("boolean"))
                 .otherwise(F.lit("string")))
    return agg.select("file_id", *by, data_type.alias("data_type"), "n_null", "n_cells")


def cast_feed_columns(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every named, non-tail cell of loaded landings as a typed value, one row per record and column.

    The value stands in the column of its type, and the other three are null. A string keeps its outer
    spaces. A missing or empty cell and an NA token have no value.
    """
    types = infer_column_types(profile, feed_rows, by=("position", "name"), distinct=False)
    # Stored, so that Spark knows how small it is and does not shuffle all records to join it.
    columns = stored(_named_columns(profile).join(types.select("file_id", "position", "data_type"), ["file_id", "position"]))
    value = T.na_to_null(F.get(F.col("cells"), F.col("position")))
    cells = (attach_files(distinct_records(feed_rows), columns)
             .select("file_id", "line_no", "position", "name", "data_type", value.alias("value")))
    of_type = lambda kind, result: F.when(F.col("data_type") == kind, result).alias(f"{kind}_value")
    return cells.select("file_id", "line_no", "position", "name", "data_type",
                        of_type("bigint", T.parse_whole_number("value")),
                        of_type("double", T.trim_whitespace("value").try_cast("double")),
                        of_type("boolean", T.trim_whitespace("value") == "True"), of_type("string", F.col("value")))


def nearest_rank_quantiles(values: DataFrame, key: str, value: str, fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank quantiles per key: the smallest v with count(x <= v) >= q * n.

    Values are first reduced to a (key, value, count) histogram with a map-side combined
    aggregate; cumulative counts run over that histogram per key.
    """
    from pyspark.sql import Window

    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = hist.select(key, value, F.sum("_c").over(w).alias("_cum"),
                      F.sum("_c").over(Window.partitionBy(key)).alias("n"))
    aggs = [F.min(F.when(F.col("_cum") >= F.col("n") * F.lit(q), F.col(value))).alias(f"p{round(q * 100)}")
            for q in fractions]
    return cum.groupBy(key).agg(F.max("n").alias("n"), *aggs)


def title_word_frequency(staged: DataFrame) -> DataFrame:
    """Per word of cleaned staged titles: staged rows and distinct titles holding it."""
    words = F.array_distinct(F.filter(F.split(F.col("title"), "[" + T.WHITESPACE_CLASS_BODY + "]+"),
                                      lambda w: w != ""))
    exploded = named_titles(staged, "title").select("title", F.explode(words).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("title").alias("n_titles"))


def related_pair_cooccurrence(staged: DataFrame, min_support: int = 3) -> DataFrame:
    """Unordered pairs of related titles listed together by at least ``min_support`` staged rows.

    Elements listed by fewer than ``min_support`` rows cannot be part of a frequent pair, so
    lists are first reduced to frequent elements (an exact pruning step) before pairs are
    generated per row and counted with a map-side combined aggregate. Rows and elements are
    numbered, so that pairs are shuffled as numbers and only frequent ones get their texts.
    """
    rows = stored(staged.select(F.monotonically_increasing_id().alias("_row"), "top_related_titles"))
    elements = rows.select("_row", F.explode("top_related_titles").alias("el"))
    frequent = stored(elements.groupBy("el").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_support)
                      .select("el", F.monotonically_increasing_id().alias("number")))
    kept = (elements.join(frequent, "el")
            .groupBy("_row").agg(F.array_sort(F.collect_list("number")).alias("items"))
            .where(F.size("items") >= 2))
    # Each element first gets a row with the elements after it, so no row holds more than one list.
    firsts = kept.select("items", F.posexplode("items").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_support)
    named = (counts.join(frequent.select(F.col("number").alias("a"), F.col("el").alias("el_a")), "a")
             .join(frequent.select(F.col("number").alias("b"), F.col("el").alias("el_b")), "b"))
    return named.select(F.least("el_a", "el_b").alias("related_a"), F.greatest("el_a", "el_b").alias("related_b"), "n_rows")


def approx_distinct_titles(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per staging table: HyperLogLog++ estimate of distinct titles and exact row count."""
    return staged.groupBy("table_name").agg(
        F.approx_count_distinct("title", rsd).cast("bigint").alias("n_titles"),
        F.count(F.lit(1)).alias("n_rows"))


def loaded_counts(profile: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """(table_name, value): the parsed count cell of every distinct record of loaded landings."""
    files = loaded_files(profile).select("file_id", "table_name", "count_pos", "max_line")
    return (attach_files(distinct_records(feed_rows), files)
            .select("table_name", T.parse_whole_number(raw_count()).alias("value"))
            .where(F.col("value").isNotNull()))


def approx_quantiles(values: DataFrame, key: str = "table_name", value: str = "value",
                     fractions=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per key: exact n and Greenwald-Khanna quantiles with relative rank error 1/accuracy."""
    q = F.percentile_approx(value, list(fractions), accuracy)
    agg = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].cast("bigint").alias(f"p{round(f * 100)}")
                                  for i, f in enumerate(fractions)])


def top_related_occurrences(profile: DataFrame, feed_rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent related-title cells over loaded records, with their counts.

    Counting is exact (a map-side combined count per element), which satisfies any error bound.
    """
    files = loaded_files(profile).select("file_id", "tail_pos", "max_line")
    occurrences = (attach_files(distinct_records(feed_rows), files)
                   .select(F.explode(packed_related()).alias("related_title")))
    counts = occurrences.groupBy("related_title").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("related_title")).limit(k)


def sample_records(profile: DataFrame, feed_rows: DataFrame, fraction: float = 0.01, seed=None) -> DataFrame:
    """Bernoulli sample of distinct loaded records: each kept independently with ``fraction``.

    A seeded hash of the record's key decides, so repeated deliveries share their fate and only
    the records kept are deduplicated. Without a seed every call draws another sample.
    """
    seed = random.getrandbits(31) if seed is None else seed
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    files = loaded_files(profile).select("file_id")
    return distinct_records(feed_rows.where(draw < fraction)).join(files, "file_id", "left_semi")
