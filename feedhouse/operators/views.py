"""Analysis over the stored warehouse: the published views and related rankings.

Child rows are aggregated per job_title before they meet the parent table, so the join sees
at most one row per title on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 10
MANAGER_PATTERN = "manager"


def _like(column: str, pattern: str):
    """LIKE with the wildcards % and _ only: a backslash stands for itself."""
    return F.col(column).like(pattern.replace("\\", "\\\\"))


def related_counts(titles: DataFrame, related: DataFrame) -> DataFrame:
    """(job_title, count): non-null child rows per stored title, 0 for a childless title."""
    per_title = (related.where(F.col("related_title").isNotNull())
                 .groupBy("job_title").agg(F.count(F.lit(1)).alias("count")))
    return (titles.select("job_title").join(per_title, "job_title", "left")
            .select("job_title", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def top_k(df: DataFrame, by: str, k: int, tie: str = "job_title") -> DataFrame:
    """The k rows with the largest ``by``, ties by ``tie`` ascending (a TakeOrderedAndProject)."""
    return df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)


def top_related_titles(titles: DataFrame, related: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k stored titles with the most related titles."""
    return top_k(related_counts(titles, related), "count", k)


def title_pdl_count(titles: DataFrame, related: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compatibility view: the same ranking as ``top_related_titles`` (it never reads pdl_count)."""
    return top_related_titles(titles, related, k)


def top_titles_by_pdl_count(titles: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k stored titles with the largest head count."""
    return top_k(titles.select("job_title", "pdl_count"), "pdl_count", k)


def pairs_with_parent(titles: DataFrame, related: DataFrame) -> DataFrame:
    """Child rows joined to their stored parent's head count."""
    return related.join(titles.select("job_title", "pdl_count"), "job_title")


def rounded_avg(pairs: DataFrame, key: str) -> DataFrame:
    """Per key: number of pairs and their mean pdl_count rounded half away from zero."""
    agg = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n_pairs"),
                                 F.sum(F.col("pdl_count").cast("decimal(38,0)")).alias("_total"))
    # Exact integer rounding: (2|total| + n) div 2n is the magnitude of round(total / n).
    t = F.col("_total")
    magnitude = F.expr("(2 * abs(_total) + n_pairs) div (2 * n_pairs)")
    return agg.select(key, "n_pairs", (F.when(t < 0, -magnitude).otherwise(magnitude)).cast("bigint").alias("avg_pdl_count"))


def manager_titles(titles: DataFrame, related: DataFrame, pattern: str = MANAGER_PATTERN) -> DataFrame:
    """Mean head count of stored titles listing a related title that matches ``pattern``.

    One row per matching related title (one row for the default exact 'manager'), zero rows
    when nothing matches.
    """
    pairs = pairs_with_parent(titles, related.where(_like("related_title", pattern)))
    return rounded_avg(pairs, "related_title").select("avg_pdl_count")


def rounded_avg_pdl_by_related(titles: DataFrame, related: DataFrame) -> DataFrame:
    """For every related title, the rounded mean head count of the stored titles listing it."""
    return rounded_avg(pairs_with_parent(titles, related), "related_title") \
        .select("related_title", "n_pairs", "avg_pdl_count")


def titles_with_related_like(titles: DataFrame, related: DataFrame, pattern: str = "%manager%") -> DataFrame:
    """Child rows whose related title matches a case-sensitive LIKE pattern, with the parent's count."""
    return (pairs_with_parent(titles, related.where(_like("related_title", pattern)))
            .select("id", "job_title", "related_title", "pdl_count"))


def related_title_popularity(related: DataFrame, k: int = 20) -> DataFrame:
    """The k related titles listed by the most distinct job titles."""
    per = related.groupBy("related_title").agg(F.count_distinct("job_title").alias("n_titles"),
                                               F.count(F.lit(1)).alias("n_rows"))
    return top_k(per, "n_titles", k, tie="related_title")
