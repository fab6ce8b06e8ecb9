"""Identity clusters: devices and accounts linked by appearing in the same message.

Connected components are computed with the alternating large-star and
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): each round is a grouped ``min`` and a join on the node,
and the number of rounds grows with the logarithm of the node count, not
with the length of the longest chain. Edges always point from the larger
node text to the smaller; the rounds end when every node has at most one edge
down, to a node with none, i.e. every component is a star around its
least node. Lineage is cut after every round with a reliable checkpoint in
the session's checkpoint folder, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.activity import parsed_events
from pulsegrid.session import checkpoint_dir


def identity_edges(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): ``mid:``/``uid:`` nodes of valid messages and one edge per linked pair.

    The distinct (mid, uid) pairs are checkpointed once, so the log is parsed
    a single time for both the edges and the node list.
    """
    checkpoint_dir(messages.sparkSession)
    ev = parsed_events(messages).where(F.col("reason").isNull())
    links = ev.select("mid", "uid").distinct().checkpoint()
    mid_node = F.concat(F.lit("mid:"), F.col("mid"))
    uid_node = F.concat(F.lit("uid:"), F.col("uid"))
    linked = links.where(F.col("uid").isNotNull())
    nodes = links.select(mid_node.alias("node")).unionByName(linked.select(uid_node.alias("node"))).distinct()
    edges = linked.select(F.greatest(mid_node, uid_node).alias("hi"), F.least(mid_node, uid_node).alias("lo"))
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects every larger neighbour of a node to the least node of its neighbourhood."""
    sym = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(least, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects a node and all its smaller neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    j = edges.join(least, "hi")
    moved = j.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge down, to a node with no edge down."""
    if edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count() > 0:
        return False
    parents = edges.select(F.col("lo").alias("hi")).distinct()
    return parents.join(edges.select("hi"), "hi", "left_semi").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component`` (least node text of its component) for every node."""
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    current = edges.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labelled = nodes.join(current.select(F.col("hi").alias("node"), F.col("lo").alias("component")), "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))


def identity_graph(messages: DataFrame) -> DataFrame:
    """One row per node with its component and the component's size."""
    nodes, edges = identity_edges(messages)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("node", "component", "component_size")
