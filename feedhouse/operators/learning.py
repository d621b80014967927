"""Learned views of titles with Spark MLlib: embeddings, job-family clusters, recommendations.

Inputs are built with DataFrame operations (explode, distinct, grouping); training uses MLlib
estimators, which partition the data across executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.text import WHITESPACE_CLASS_BODY
from feedhouse.operators.keys import dense_ids
from feedhouse.operators.staging import named_titles
from feedhouse.session import stored


def _factorise(links: DataFrame, rank: int, seed: int) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Implicit-feedback ALS over distinct (job_title, related_title) links.

    Returns the model and the numbering of both sides: (job_title, user) and (related_title, item).
    The factors are blocks spread over the executors; no vocabulary is held in one place.
    """
    jobs = dense_ids(links.select("job_title").distinct(), "job_title", "user").withColumn("user", F.col("user").cast("int"))
    items = (dense_ids(links.select("related_title").distinct(), "related_title", "item")
             .withColumn("item", F.col("item").cast("int")))
    ratings = stored(links.join(jobs, "job_title").join(items, "related_title")
                     .select("user", "item", F.lit(1.0).alias("rating")))
    als = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop")
    return als.fit(ratings), jobs, items


def title_embeddings(staged: DataFrame, size: int = 16, seed: int = 7) -> DataFrame:
    """(title, vector): factors of the title by related-title matrix.

    Titles that share related titles get similar vectors. A title without any counts as related to
    itself, which puts it near the titles that list it. No titles give no rows.
    """
    rows = named_titles(staged, "title", "top_related_titles").withColumnRenamed("title", "job_title")
    listed = F.when(F.size("top_related_titles") > 0, F.col("top_related_titles")).otherwise(F.array("job_title"))
    links = stored(rows.select("job_title", F.explode(listed).alias("related_title")).distinct())
    if links.isEmpty():
        return links.select(F.col("job_title").alias("title"), F.array().cast("array<float>").alias("vector"))
    model, jobs, _ = _factorise(links, size, seed)
    return (jobs.join(model.userFactors.withColumnRenamed("id", "user"), "user")
            .select(F.col("job_title").alias("title"), F.col("features").alias("vector")))


def title_profiles(staged: DataFrame) -> DataFrame:
    """(title, tokens): each cleaned title's words plus every related title listed for it."""
    words = F.filter(F.split("title", "[" + WHITESPACE_CLASS_BODY + "]+"), lambda w: w != "")
    # Both kinds come from one pass over the rows, which would otherwise be staged twice.
    tokens = F.array_union(words, F.coalesce("top_related_titles", F.array().cast("array<string>")))
    return (named_titles(staged, "title", "top_related_titles")
            .select("title", F.explode(tokens).alias("token")).distinct()
            .groupBy("title").agg(F.collect_list("token").alias("tokens")))


def title_clusters(staged: DataFrame, k: int = 20, seed: int = 7, features: int = 1 << 16) -> DataFrame:
    """(title, cluster): k-means over TF-IDF of each title's words and related titles."""
    prof = stored(title_profiles(staged))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features).transform(prof)
    tfidf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    unit = stored(Normalizer(inputCol="tfidf", outputCol="features").transform(tfidf))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(unit)
    return model.transform(unit).select("title", F.col("cluster").cast("int"))


def related_recommendations(related: DataFrame, k: int = 5, rank: int = 16, seed: int = 7) -> DataFrame:
    """(job_title, related_title, score): related titles a title does not list yet, ranked by an
    implicit-feedback ALS model trained on the stored title -> related-title links.

    The best ``k`` unlisted titles are among the best k + n of all, n being the titles listed. Job
    titles are asked for in groups of like n (by powers of two), so a long list costs only its own.
    """
    links = stored(related.select("job_title", "related_title").distinct())
    if links.isEmpty():
        return links.withColumn("score", F.lit(0.0).cast("float"))
    model, jobs, items = _factorise(links, rank, seed)
    reach = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    users = stored(links.groupBy("job_title").agg(reach.alias("reach")).join(jobs, "job_title"))
    recs = [model.recommendForUserSubset(users.where(F.col("reach") == r["reach"]), k + 2 ** r["reach"])
            for r in users.select("reach").distinct().collect()]
    recs = (reduce(DataFrame.unionByName, recs).select("user", F.explode("recommendations").alias("r"))
            .select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("score")))
    named = (recs.join(jobs, "user").join(items, "item")
             .join(links, ["job_title", "related_title"], "left_anti"))
    best = Window.partitionBy("job_title").orderBy(F.col("score").desc(), F.col("related_title"))
    return (named.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") <= k)
            .select("job_title", "related_title", "score"))
