"""Graph jobs over the stored warehouse links: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.operators import graph
from feedhouse.sources import feed
from feedhouse.sources.versions import written

DEFAULT_SOURCE = "software engineer"


def _tables(spark: SparkSession, folder: str):
    return feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder)


def title_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Integer ids for every title the warehouse holds, in code-point order, written as a table."""
    return written(graph.title_lookup(*_tables(spark, folder)), "title_lookup")


def related_title_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The child table as integer title ids with the parent's head count, written as a table."""
    titles, related = _tables(spark, folder)
    return written(graph.related_facts(titles, related, graph.title_lookup(titles, related)), "title_facts")


def reciprocal_related_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titles that list each other as related."""
    return graph.reciprocal_pairs(feed.warehouse_related(spark, folder))


def related_title_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of titles connected through related-title links."""
    titles, related = _tables(spark, folder)
    return graph.connected_components(graph.vertices(titles, related), graph.directed_edges(related))


def related_title_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """How central each title is in the related-title graph."""
    titles, related = _tables(spark, folder)
    return graph.pagerank(graph.vertices(titles, related), graph.directed_edges(related, drop_self=True))


def title_hop_distance(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Related-title steps from a starting title to every title it reaches."""
    return graph.hop_distance(graph.directed_edges(feed.warehouse_related(spark, folder)), source)


def reachable_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many other titles each title reaches through related-title links."""
    titles, related = _tables(spark, folder)
    return graph.reachable_counts(graph.vertices(titles, related), graph.directed_edges(related))


def related_title_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of titles linked more to each other than to the rest (label propagation)."""
    titles, related = _tables(spark, folder)
    return graph.label_propagation(graph.vertices(titles, related), graph.directed_edges(related))
