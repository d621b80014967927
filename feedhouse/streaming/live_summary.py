"""A summary of all staged titles that stays right while files stream in and replace each other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.staging import summarize_titles
from feedhouse.sources.buckets import BucketedTables
from feedhouse.streaming.feed_stream import TitleFeedLoader

STAGED_SCHEMA = ("table_name string, source_file string, file_id bigint, arrived_at timestamp, title string, "
                 "pdl_count bigint, top_related_titles array<string>")
SUMMARY_SCHEMA = "title string, n_files bigint, n_related bigint, pdl_count bigint"


class LiveTitleSummary(TitleFeedLoader):
    """Keeps the staging rows twice, by file and by title, and the summary by title.

    By file a batch finds what its landings replace; by title it finds all other rows of the titles that change.
    Only buckets with such files and titles are read and written, and the three tables switch in one step. A batch
    that runs again finds its own rows in place and leaves the same tables.
    """

    def __init__(self, feed_rows: DataFrame, root: str, buckets: int = 64):
        super().__init__(feed_rows, root)
        self.tables = BucketedTables(feed_rows.sparkSession, os.path.join(root, "tables"), {
            "by_file": ("source_file", STAGED_SCHEMA), "by_title": ("title", STAGED_SCHEMA),
            "summary": ("title", SUMMARY_SCHEMA)}, buckets)

    def summary(self) -> DataFrame:
        """One row per staged title: files that hold it, distinct related titles, head count of its latest file."""
        return self.tables.read("summary")

    def _load_together(self, landings: DataFrame) -> DataFrame:
        tables = self.tables
        files = tables.touched("by_file", landings.select(F.col("file_name").alias("source_file")))
        stored = tables.read("by_file", files)
        statuses, staged = self._staged(landings, stored)
        staged = staged.select(*stored.columns).checkpoint()
        loaded = staged.select("source_file").distinct()
        replaced = stored.join(loaded, "source_file", "left_semi")
        titles = tables.touched("by_title", replaced.select("title").unionByName(staged.select("title")))
        if titles:
            by_title = (tables.read("by_title", titles).join(loaded, "source_file", "left_anti")
                        .select(*stored.columns).unionByName(staged).checkpoint())
            by_file = stored.join(loaded, "source_file", "left_anti").select(*stored.columns).unionByName(staged)
            tables.commit(by_file=(by_file, files), by_title=(by_title, titles),
                          summary=(summarize_titles(by_title), titles))
        return statuses
