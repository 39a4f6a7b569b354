"""Graph analytics on the author-repository commit graph, as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current node values and a
group-by; the values are checkpointed after every round (or every few
rounds) so that lineage stays short and a lost executor only recomputes the
last round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.sources.workspace import checkpointed


def author_repo_edges(commits: DataFrame) -> DataFrame:
    """Distinct (author_login, repo_full_name) pairs of authored commits with a sha."""
    return commits.where(F.col("sha").isNotNull() & F.col("author_login").isNotNull()).select("author_login", "repo_full_name").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The connected component of every node of an undirected graph.

    ``links`` holds one edge per row in its first two columns, of one
    sortable type; repeated edges, both directions and self-loops are fine,
    edges with a NULL end are ignored.  Returns ``node`` and ``component``,
    the smallest node that it reaches.  Nodes without an edge to another node
    are not returned.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which rewire every
    node towards the smallest one near it.  The rounds grow with the logarithm
    of the longest path, and the edges never exceed their first number.
    Neighbourhoods are only reduced to their minimum and joined back, so a
    node with very many neighbours is never gathered in one task.  The minima
    are stored first: Spark splits a hot key only in joins of which it
    shuffles both sides.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = checkpointed(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where((a != b) & a.isNotNull() & b.isNotNull()).distinct())
    while not _are_stars(edges):
        ends = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        lowest = checkpointed(ends.groupBy("node").agg(F.min("other").alias("_m")).select("node", F.least("node", "_m").alias("low")))
        edges = checkpointed(ends.where(F.col("other") > F.col("node")).join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())
        lowest = checkpointed(edges.groupBy("hi").agg(F.min("lo").alias("low")))
        moved = edges.join(lowest, "hi").where(F.col("lo") > F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = checkpointed(moved.union(lowest).distinct())
    return edges.toDF("node", "component").union(edges.select("lo", "lo").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one smaller end, which itself has none."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("lo", F.lit(0), F.lit(1)))
    loose = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR (up = 1 AND down = 1)")
    return loose.isEmpty()


def repo_components(edges: DataFrame) -> DataFrame:
    """Connected components of repositories linked by shared authors.

    Repositories and authors are the nodes of one graph; their names are
    prefixed so that repositories sort first and the component's label is its
    smallest repository name.
    """
    edges = edges.where(F.col("repo_full_name").isNotNull())
    nodes = connected_components(edges.select(F.concat(F.lit("0"), "repo_full_name").alias("repo"), F.concat(F.lit("1"), "author_login").alias("author")))
    labels = checkpointed(nodes.where(F.col("node").startswith("0")).select(F.expr("substring(node, 2)").alias("repo_full_name"), F.expr("substring(component, 2)").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("repo_full_name", "component_id", "component_size")


def weighted_pagerank(commits: DataFrame, damping: float = 0.85, tol: float = 1e-10, sweeps_per_check: int = 5, max_sweeps: int = 500) -> DataFrame:
    """PageRank over the undirected author-repository graph weighted by commit counts.

    The fixed point of r(v) = (1 - d) / V + d * sum over neighbours u of
    r(u) * w(u, v) / W(u).  The graph is bipartite, so each sweep updates the
    logins from the repositories and then the repositories from the new
    logins (Gauss-Seidel order): the same fixed point, reached in about half
    the rounds of updating both sides at once.  Every node has an edge, so
    the ranks sum to 1.  Ranks are checkpointed after every sweep, which keeps
    each round's plan shallow; every ``sweeps_per_check`` sweeps the total
    change is compared with ``tol``.
    """
    w = checkpointed(commits.where(F.col("author_login").isNotNull()).groupBy("author_login", "repo_full_name").agg(F.count(F.lit(1)).cast("double").alias("w")))
    # Every sweep moves numbers instead of names.
    logins = checkpointed(w.groupBy("author_login").agg(F.sum("w").alias("_lt")).withColumn("l", F.monotonically_increasing_id()))
    repos = checkpointed(w.groupBy("repo_full_name").agg(F.sum("w").alias("_rt")).withColumn("r", F.monotonically_increasing_id()))
    # Share of each node's weight that flows along each edge, in both directions.
    arcs = checkpointed(w.join(logins, "author_login").join(repos, "repo_full_name").select("l", "r", (F.col("w") / F.col("_lt")).alias("p_login"), (F.col("w") / F.col("_rt")).alias("p_repo")))
    # Two copies of the edge list, each kept on disk in the partitions of one
    # side's key, so that sweeps shuffle ranks and what flows, but no edges.
    parts = int(commits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_repo = arcs.select("r", "l", "p_repo").repartition(parts, "r").persist(StorageLevel.DISK_ONLY)
    by_login = arcs.select("l", "r", "p_login").repartition(parts, "l").persist(StorageLevel.DISK_ONLY)
    v = logins.count() + repos.count()
    teleport = F.lit((1.0 - damping) / v)
    # Start from the weighted degree share, the walk's stationary distribution
    # without teleports, which lies close to the fixed point.
    total = w.select(F.sum("w")).first()[0] * 2.0
    login_r = logins.select("l", (F.col("_lt") / total).alias("rl"))
    repo_r = repos.select("r", (F.col("_rt") / total).alias("rr"))
    done = 0
    try:
        while done < max_sweeps:
            prev_l, prev_r = login_r, repo_r
            for _ in range(sweeps_per_check):
                login_r = checkpointed(by_repo.join(repo_r.hint("shuffle_hash"), "r").groupBy("l").agg((teleport + F.lit(damping) * F.sum(F.col("rr") * F.col("p_repo"))).alias("rl")))
                repo_r = checkpointed(by_login.join(login_r.hint("shuffle_hash"), "l").groupBy("r").agg((teleport + F.lit(damping) * F.sum(F.col("rl") * F.col("p_login"))).alias("rr")))
            done += sweeps_per_check
            change = (
                prev_l.join(login_r.withColumnRenamed("rl", "_n"), "l").select(F.sum(F.abs(F.col("rl") - F.col("_n")))).first()[0]
                + prev_r.join(repo_r.withColumnRenamed("rr", "_n"), "r").select(F.sum(F.abs(F.col("rr") - F.col("_n")))).first()[0]
            )
            if change < tol:
                break
        else:
            raise RuntimeError(f"ranks still change by {change} after {done} sweeps; raise max_sweeps or tol")
    finally:
        by_repo.unpersist()
        by_login.unpersist()
    return logins.join(login_r, "l").select(F.lit("login").alias("node_type"), F.col("author_login").alias("node_id"), F.col("rl").alias("rank")).unionByName(
        repos.join(repo_r, "r").select(F.lit("repo").alias("node_type"), F.col("repo_full_name").alias("node_id"), F.col("rr").alias("rank"))
    )
