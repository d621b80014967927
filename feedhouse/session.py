"""Spark session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and aggregations from runtime sizes
# (broadcasting only sides it has measured), splits skewed join partitions even where that
# costs an extra exchange, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedhouse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage, making sure the SparkContext knows it.

    The folder comes from the session: the SparkContext's checkpoint directory, else the
    ``spark.checkpoint.dir`` setting. Only a local-mode session with neither gets a fresh
    temporary folder of its own; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="feedhouse-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder for one job run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


# The folders that ``stored`` wrote within the innermost ``temporary_tables`` block.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Remove the tables that ``stored`` writes within this block as soon as the block ends.

    The block gets a function like ``stored`` whose table outlives it. Nothing else that was read from the removed
    tables can be used afterwards.
    """
    made: list[str] = []
    around = _TEMPORARY.get()
    outer = _TEMPORARY.set(made)

    def keep(df: DataFrame, **options) -> DataFrame:
        inner = _TEMPORARY.set(around)
        try:
            return stored(df, **options)
        finally:
            _TEMPORARY.reset(inner)

    try:
        yield keep
    finally:
        _TEMPORARY.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, **options) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it back.

    Cuts the lineage: later steps read finished Parquet files (only the columns they need), and
    a lost executor never repeats the work behind them. Spark also knows the size of such a table
    before it plans a join. ``options`` are those of the Parquet writer.
    """
    path = work_folder(df.sparkSession, "table")
    if (made := _TEMPORARY.get()) is not None:
        made.append(path)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
