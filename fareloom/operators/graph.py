"""PageRank over a weighted edge list, as a sequence of DataFrame joins and aggregates.

The edges are normalised by out-weight once, extended with bookkeeping edges,
hash-partitioned by target and checkpointed:

* every node without out-edges gets an edge to a virtual *sink*, and the
  sink has an edge of weight 1/N to every node, so the rank mass of
  dangling nodes is collected in one iteration and spread evenly in the
  next, like any other contribution;
* every node gets a zero-weight self edge, so each iteration's aggregate
  yields a row for every node, even one without in-edges.

Each iteration then reads the previous ranks exactly once: they are
broadcast (the node count is checked first) to the edges and contributions
are summed per target -- one join and one aggregate, no global step.  At the
fixed point the sink holds exactly the dangling mass, so the ranks are the
usual PageRank.  A reliable checkpoint every few iterations cuts the lineage
and is where convergence is checked; the driver receives one number per
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_NODES = 5_000_000
SINK = -1


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             check_every: int = 10, partitions: int | None = None,
             edges_per_partition: int = 500_000,
             max_broadcast_nodes: int = DEFAULT_MAX_NODES) -> DataFrame:
    """Stationary ranks ``r(b) = (1-d)/N + d * sum_a r(a) w(a,b) / out(a)``, summing to 1.

    Nodes are every endpoint of an edge (non-negative integer ids); nodes
    without out-edges spread their rank evenly over all N nodes.  Iterates
    until the L1 change between two checks falls below ``tol``, which bounds
    every rank's error by about ``tol``.  The partition count follows the
    edge count (``edges_per_partition``), capped by the session's shuffle
    partitions: a small graph iterates in few tasks instead of paying
    scheduling overhead for thousands of near-empty ones.  Returns
    ``(node, rank)``.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("node"),
                     F.col(weight).cast("double").alias("w")).checkpoint()
    if partitions is None:
        cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(1, min(cap, -(-e.count() // edges_per_partition)))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = (e.select(F.col("src").alias("node")).union(e.select("node")).distinct()
             .repartition(partitions, "node").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    sink = F.lit(SINK).cast("long")
    dangling = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti").checkpoint()
    n_dangling = dangling.count()
    extended = (e.join(out, "src").select("src", "node", (F.col("w") / F.col("out")).alias("p"))
                .unionByName(dangling.select(F.col("node").alias("src"), sink.alias("node"),
                                             F.lit(1.0).alias("p")))
                .unionByName(nodes.select(sink.alias("src"), "node", F.lit(1.0 / n).alias("p")))
                .unionByName(nodes.select(F.col("node").alias("src"), "node", F.lit(0.0).alias("p")))
                .repartition(partitions, "node").checkpoint())
    teleport = (1.0 - damping) / n
    broadcastable = n + 1 <= max_broadcast_nodes

    start = nodes.withColumn("rank", F.lit(1.0 / n))
    if n_dangling:
        start = start.unionByName(spark.range(1).select(sink.alias("node"),
                                                        F.lit(n_dangling / n).alias("rank")))
    ranks = start.checkpoint()
    last = ranks
    for i in range(1, max_iter + 1):
        side = ranks.select(F.col("node").alias("src"), "rank")
        contrib = extended.join(F.broadcast(side) if broadcastable else side, "src") \
            .groupBy("node").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        # The sink keeps the raw dangling mass; real nodes get teleport plus damped inflow.
        ranks = contrib.select("node", F.when(F.col("node") == sink, F.col("c")).otherwise(
            F.lit(teleport) + F.lit(damping) * F.col("c")).alias("rank"))
        if i % check_every == 0 or i == max_iter:
            ranks = ranks.checkpoint()
            delta = ranks.join(last.withColumnRenamed("rank", "old"), "node") \
                .where(F.col("node") != sink) \
                .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            last = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} iterations")
    return ranks.where(F.col("node") != sink)
