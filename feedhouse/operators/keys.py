"""Dense surrogate keys without a single-partition window.

``dense_ids`` numbers rows 1..n (or start+1..start+n) in a sort order, as a database
sequence filled by an ordered insert would. A global ``row_number()`` would pull every row
into one task; instead the rows are range-partitioned on the sort keys, sorted within each
partition and tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower bits). The tagged rows are checkpointed to the session's
checkpoint folder so the numbering is fixed and survives executor loss, the per-partition
row counts (one row per partition, so their size is bounded by the partition count) become
running offsets, and each row's id is its offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.session import checkpoint_dir

_POSITION_BITS = 33


def dense_ids(df: DataFrame, order_cols, id_col: str = "id", start=0) -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + n following ascending ``order_cols``.

    Rows equal in all order columns get consecutive ids in an unspecified order. ``start`` may
    be an int or a one-row, one-column DataFrame holding the value to continue after.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    tagged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    tagged = tagged.withColumn("_part", part)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        first = start.select(F.col(start.columns[0]).cast("bigint").alias("_start"), F.lit(0).alias("_j"))
        offsets = (offsets.withColumn("_j", F.lit(0))
                   .join(F.broadcast(first), "_j")
                   .select("_part", (F.col("_offset") + F.col("_start")).alias("_offset")))
    else:
        offsets = offsets.withColumn("_offset", F.col("_offset") + F.lit(int(start)))
    position = F.col("_tag") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + position + 1).cast("bigint"))
            .drop("_tag", "_part", "_offset"))
