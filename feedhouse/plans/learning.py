"""Learning jobs over the tables in a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.operators import learning
from feedhouse.plans.feed import staged
from feedhouse.sources import feed


def title_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A vector per cleaned title learned from the titles it is listed with."""
    return learning.title_embeddings(staged(spark, folder))


def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Job families: k-means clusters of cleaned titles by words and related titles."""
    return learning.title_clusters(staged(spark, folder))


def related_title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five related titles per stored title that it does not list yet."""
    return learning.related_recommendations(feed.warehouse_related(spark, folder))
