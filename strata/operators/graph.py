"""Connected components of a bipartite graph given as (node, link) rows, for example client ids
linked through shared email addresses.

Min-label propagation: every node starts with its own id as label; each round a link takes the
smallest label of its nodes and a node the smallest label of its links, followed by one pointer
jump (a node takes its label's label) that shortens long chains. Both steps are `min`
aggregations, combined map-side, so a link shared by a huge number of nodes costs no single task
its whole group; the pointer jump joins on labels with the popular labels salted. Each round's
labels are checkpointed to the session's checkpoint folder, which keeps the plan and lineage short
however many rounds the chains need. The loop stops when no link changes a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import hot_keys, salted_join


def connected_components(edges: DataFrame, node: str = "node", link: str = "link", known: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of `edges`; component is the smallest node id of the
    node's connected component. `known` may have the components (node, component) of some of the
    edges; then only what the others join takes further rounds."""
    edges = edges.select(F.col(node).alias("node"), F.col(link).alias("link")).where(
        F.col("node").isNotNull() & F.col("link").isNotNull()
    ).distinct().checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    if known is not None:
        labels = labels.join(known, "node", "left").select("node", F.coalesce("component", "label").alias("label"))
    labels = labels.checkpoint(eager=True)
    # Links shared by a large share of the nodes (one email used by many clients) are found once;
    # their edges are salted when the links' labels are sent back to the nodes.
    popular_links = hot_keys(edges, "link")
    while True:
        link_label = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
        pulled = (
            salted_join(edges, link_label, "link", "inner", hot=popular_links)
            .groupBy("node").agg(F.min("label").alias("pulled"))
        )
        step = labels.join(pulled, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"), F.col("label").alias("old")
        ).checkpoint(eager=True)
        # Where no link brings a smaller label, all nodes of a component have the same one.
        if step.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
        step = step.drop("old")
        targets = step.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        # The step is stored, so finding the labels that it made popular does not evaluate it again.
        labels = salted_join(step, targets, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)


def linked_components(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """As `connected_components`, for the nodes that share a link with another node only. A link with a
    single node connects nothing; such links, usually most of them, are left out before the first round,
    so the rounds shuffle and store only what can still change."""
    # Smallest and greatest node are combined map-side, however many nodes a link has.
    shared = edges.groupBy(link).agg(F.min(node).alias("_first"), F.max(node).alias("_last")).where("_first < _last")
    return connected_components(edges.join(shared.select(link), link, "left_semi"), node, link)
