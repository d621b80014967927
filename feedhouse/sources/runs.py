"""Runs that change the stored warehouse: each writes all its tables and switches them in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators import graph, loads, warehouse
from feedhouse.operators.keys import dense_ids
from feedhouse.session import checkpoint_dir
from feedhouse.sources.versions import VersionedTables


def refresh_warehouse(tables: VersionedTables, staged: DataFrame, titles: DataFrame, related: DataFrame) -> None:
    """Merge staged rows, with file_id and arrived_at, into the parent and the child table.

    ``titles`` and ``related`` are the two tables as they are. A second run with the same rows changes nothing.
    """
    checkpoint_dir(tables.spark)
    staged = staged.checkpoint()
    merged = warehouse.upsert_titles(warehouse.staged_upsert_source(staged), titles).select("job_title", "pdl_count").checkpoint()
    children = warehouse.refresh_related(staged, merged, related).select("id", "job_title", "related_title")
    tables.commit(job_titles=merged, related_titles=children)


def refresh_star_schema(tables: VersionedTables, lookup: DataFrame) -> None:
    """Bring the lookup and the fact table in line with the current warehouse tables.

    ``lookup`` is the lookup table so far. Its titles keep their ids, and new ones follow in code-point order.
    """
    titles, related = tables.read("job_titles"), tables.read("related_titles")
    new = graph.vertices(titles, related).join(lookup, "title", "left_anti")
    last = lookup.agg(F.coalesce(F.max("title_id"), F.lit(0)).alias("last"))
    lookup = lookup.select("title_id", "title").unionByName(
        dense_ids(new, "title", "title_id", start=last).select("title_id", "title")).checkpoint()
    tables.commit(title_lookup=lookup, title_facts=graph.related_facts(titles, related, lookup))


def load_batches(tables: VersionedTables, requests: DataFrame, batches: DataFrame, titles: DataFrame,
                 related: DataFrame) -> None:
    """Run all load requests in order: store the accepted batches and the history of all requests.

    New child rows are numbered after the largest stored id, by title and related title.
    """
    history = loads.warehouse_load_history(requests, batches, titles).checkpoint()
    accepted = batches.join(history.where("accepted").select("load_id"), "load_id", "left_semi")
    parents = accepted.select(F.col("title").alias("job_title"), F.col("pdl_count").cast("bigint"))
    children = accepted.select(F.col("title").alias("job_title"), F.explode("top_related_titles").alias("related_title"))
    children = dense_ids(children, ["job_title", "related_title"], start=warehouse.max_id(related))
    columns = ["id", "job_title", "related_title"]
    tables.commit(load_history=history, related_titles=related.select(columns).unionByName(children.select(columns)),
                  job_titles=titles.select("job_title", F.col("pdl_count").cast("bigint")).unionByName(parents))
