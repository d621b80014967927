"""Build small feed_files / feed_rows tables in memory from CSV-like records."""

from __future__ import annotations

import datetime as dt

FILES_SCHEMA = ("file_id bigint, path string, file_name string, arrived_at timestamp, "
                "produced_at timestamp, header array<string>, n_bytes bigint")
ROWS_SCHEMA = "file_id bigint, line_no int, cells array<string>"


def landing(file_id, file_name, header, records, path=None, arrived=None, produced=None):
    """One landing: its feed_files row and its feed_rows rows (line numbers from 1)."""
    arrived = arrived or dt.datetime(2026, 1, 1) + dt.timedelta(hours=file_id)
    files_row = (file_id, path or f"imports/{file_name}", file_name, arrived, produced, header, 100)
    rows = [(file_id, i + 1, list(cells)) for i, cells in enumerate(records)]
    return files_row, rows


def tables(spark, landings, extra_rows=()):
    files = [f for f, _ in landings]
    rows = [r for _, rs in landings for r in rs] + list(extra_rows)
    return (spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA))
