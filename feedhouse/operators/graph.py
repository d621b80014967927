"""Graph analytics over the title -> related-title links of the warehouse.

Vertices are titles (stored titles and every string used as a job or related title); each
child row is an edge job_title -> related_title. Iterative algorithms are written as repeated
DataFrame joins and aggregations. Every round's state is checkpointed to the session's
checkpoint folder, so lineage stays short and a lost executor only repeats one round; the
driver only sees one scalar per round (how much changed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.keys import dense_ids
from feedhouse.session import stored


def vertices(titles: DataFrame, related: DataFrame) -> DataFrame:
    """(title): every distinct stored title, job title and related title."""
    return (titles.select(F.col("job_title").alias("title"))
            .unionByName(related.select(F.col("job_title").alias("title")))
            .unionByName(related.select(F.col("related_title").alias("title")))
            .where(F.col("title").isNotNull())
            .distinct())


def directed_edges(related: DataFrame, drop_self: bool = False) -> DataFrame:
    """(src, dst): distinct job_title -> related_title links."""
    edges = related.select(F.col("job_title").alias("src"), F.col("related_title").alias("dst")).distinct()
    return edges.where(F.col("src") != F.col("dst")) if drop_self else edges


def title_lookup(titles: DataFrame, related: DataFrame) -> DataFrame:
    """(title_id, title): dense integer ids 1..n in code-point order of title."""
    return dense_ids(vertices(titles, related), "title", "title_id").select("title_id", "title")


def related_facts(titles: DataFrame, related: DataFrame, lookup: DataFrame) -> DataFrame:
    """Child rows as integer ids plus the parent's head count."""
    job = lookup.select(F.col("title").alias("job_title"), F.col("title_id").alias("job_title_id"))
    rel = lookup.select(F.col("title").alias("related_title"), F.col("title_id").alias("related_title_id"))
    return (related.join(job, "job_title").join(rel, "related_title")
            .join(titles.select("job_title", "pdl_count"), "job_title", "left")
            .select("id", "job_title_id", "related_title_id", "pdl_count"))


def reciprocal_pairs(related: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) where a lists b and b lists a."""
    e = directed_edges(related, drop_self=True)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (e.join(back, ["src", "dst"], "left_semi")
            .where(F.col("src") < F.col("dst"))
            .select(F.col("src").alias("title_a"), F.col("dst").alias("title_b")))


def connected_components(verts: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, component, size): component is the smallest title in the undirected component.

    Randomised contraction: each round every vertex joins the member of its neighbourhood that comes
    first in a fresh hash order, and the edges are drawn anew between the joined vertices. Whatever
    the graph's shape, a constant part of the vertices disappears in each round, so long chains take
    few rounds and the edge table shrinks fast. It ends when no edge is left.
    """
    edges = stored(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                        .where(F.col("src") != F.col("dst")).distinct())
    labels = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct().withColumn("label", F.col("v"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def order(vertex):
            return F.struct(F.xxhash64(F.lit(turn), F.col(vertex)).alias("h"), F.col(vertex).alias("v"))

        first = F.least(order("src"), order("dst"))
        joined = (edges.select(F.col("src").alias("v"), first.alias("to"))
                  .unionByName(edges.select(F.col("dst").alias("v"), first.alias("to")))
                  .groupBy("v").agg(F.min("to").alias("to")).select("v", F.col("to.v").alias("to")))
        joined = stored(joined)
        labels = stored(labels.join(joined.select(F.col("v").alias("label"), "to"), "label", "left")
                             .select("v", F.coalesce("to", "label").alias("label")))
        edges = stored(edges.join(joined.select(F.col("v").alias("src"), F.col("to").alias("a")), "src")
                            .join(joined.select(F.col("v").alias("dst"), F.col("to").alias("b")), "dst")
                            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
                            .where(F.col("src") != F.col("dst")).distinct())
    found = labels.groupBy("label").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("size"))
    labels = labels.join(found, "label").select(F.col("v").alias("title"), "component", "size")
    return (verts.select("title").join(labels, "title", "left")
            .select("title", F.coalesce("component", "title").alias("component"),
                    F.coalesce("size", F.lit(1)).cast("bigint").alias("size")))


def pagerank(verts: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-7, checkpoint_every: int = 5) -> DataFrame:
    """(title, score): PageRank with uniform teleport and dangling mass spread over all vertices.

    Power iteration until no score changes by more than ``tol`` of itself, so the accuracy does not
    depend on the size of the graph. The dangling mass and the change are one small aggregate per
    round.
    """
    e = edges.where(F.col("src") != F.col("dst")).distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = stored(e.join(out_deg, "src"))
    v = stored(verts.select(F.col("title").alias("v"))
                    .join(out_deg.withColumnRenamed("src", "v"), "v", "left")
                    .select("v", F.coalesce("deg", F.lit(0)).alias("deg")))
    n = v.count()
    rank = stored(v.select("v", "deg", F.lit(1.0 / n).alias("r")))
    held, i = None, 0
    while True:
        dangling = rank.where(F.col("deg") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
        contrib = (e.join(rank.select(F.col("v").alias("src"), "r"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") / F.col("deg")).alias("c")))
        new = (rank.select("v", "deg", F.col("r").alias("old")).join(contrib, "v", "left")
               .select("v", "deg", "old",
                       (F.lit((1 - damping) / n) + F.lit(damping)
                        * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("r")))
        new = stored(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        change = new.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0]
        if held is not None:
            held.unpersist()
        rank, held, i = new.select("v", "deg", "r"), new, i + 1
        if change is None or change < tol:
            break
    return rank.select(F.col("v").alias("title"), F.col("r").alias("score"))


def hop_distance(edges: DataFrame, source: str) -> DataFrame:
    """(title, hops): least number of directed edges from ``source``; unreachable titles left out."""
    spark = edges.sparkSession
    e = stored(edges.select("src", "dst").distinct())
    visited = stored(spark.createDataFrame([(source, 0)], "title string, hops int"))
    frontier = visited
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        reached = (frontier.select(F.col("title").alias("src")).join(e, "src")
                   .select(F.col("dst").alias("title")).distinct()
                   .join(visited, "title", "left_anti")
                   .select("title", F.lit(hop).cast("int").alias("hops")))
        frontier = stored(reached)
        visited = stored(visited.unionByName(frontier))
    return visited


def reachable_counts(verts: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, n_reachable): distinct other vertices reached by a directed path of >= 1 edge.

    Semi-naive transitive closure: each round extends only the pairs found in the previous
    round by one edge and keeps those not seen before.
    """
    e = stored(edges.select("src", "dst").distinct())
    closure = e
    delta = e
    while not delta.isEmpty():
        step = (delta.select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct()
                .join(closure, ["src", "dst"], "left_anti"))
        delta = stored(step)
        closure = stored(closure.unionByName(delta))
    counts = (closure.where(F.col("src") != F.col("dst"))
              .groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("n_reachable")))
    return (verts.join(counts, "title", "left")
            .select("title", F.coalesce("n_reachable", F.lit(0)).cast("bigint").alias("n_reachable")))


def label_propagation(verts: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, community): communities by synchronous label propagation.

    Each round every vertex with neighbours takes the label carried by most of its undirected
    edges (ties to the smallest label); isolated vertices keep their own title. It ends when the
    labels equal those of one or two rounds before, as two sides of a graph may swap labels forever.
    """
    from pyspark.sql import Window

    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")))
    und = stored(und)
    labels = stored(verts.select(F.col("title").alias("v"), F.col("title").alias("label")))
    best = Window.partitionBy("v").orderBy(F.col("n").desc(), F.col("label"))
    earlier = []
    while True:
        votes = (und.join(labels.withColumnRenamed("v", "src"), "src")
                 .groupBy(F.col("dst").alias("v"), "label").agg(F.count(F.lit(1)).alias("n")))
        winner = (votes.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") == 1)
                  .select("v", F.col("label").alias("new")))
        new = stored(labels.join(winner, "v", "left")
                          .select("v", F.coalesce("new", "label").alias("label")))
        earlier = [labels, *earlier[:1]]
        labels = new
        if any(new.join(old.withColumnRenamed("label", "was"), "v").where(F.col("label") != F.col("was")).isEmpty()
               for old in earlier):
            break
    return labels.select(F.col("v").alias("title"), F.col("label").alias("community"))
