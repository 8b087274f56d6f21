"""Iterative graph operators expressed as DataFrame joins and aggregations.

Each round is a join plus a grouped minimum; rounds repeat until nothing
changes. Lineage is cut every round with ``checkpoint()`` (reliable, in the
session's checkpoint folder), so a lost executor recomputes one round, not
the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def components_by_shared_attribute(members: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of members that share an attribute value.

    ``members`` has one column ``member``; ``links`` has (member, attr).
    Two members are connected when they share an attr, directly or through
    other members. Returns (member, component), component being the
    smallest member id of the component; a member without links is alone.

    Labels travel member -> attr -> member as grouped minimums, so a popular
    attribute costs one aggregated row per round, never all pairs of its
    members.
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    links = links.select("member", "attr").distinct().checkpoint()
    labels = members.select("member", F.col("member").alias("label")).distinct().checkpoint()
    moved = 1
    while moved:
        attr_label = (links.join(labels, "member")
                           .groupBy("attr").agg(F.min("label").alias("label")))
        reached = (links.join(attr_label, "attr")
                        .groupBy("member").agg(F.min("label").alias("reached")))
        stepped = (labels.join(reached, "member", "left")
                         .select("member", "label",
                                 F.least("label", F.coalesce("reached", "label")).alias("__new")))
        # Pointer jumping: a member also takes its new label's own label, which
        # is in the same component, so labels cross long chains in few rounds.
        parents = stepped.select(F.col("member").alias("__p"), F.col("__new").alias("__pl"))
        updated = (stepped.join(parents, F.col("__new") == F.col("__p"), "left")
                          .select("member",
                                  F.least("__new", F.coalesce("__pl", "__new")).alias("__next"),
                                  "label")
                          .select("member", F.col("__next").alias("label"),
                                  (F.col("__next") < F.col("label")).alias("__moved"))
                          .checkpoint())
        moved = updated.where(F.col("__moved")).limit(1).count()
        labels = updated.drop("__moved")
    return labels.select("member", F.col("label").alias("component"))


def distance_to_sinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Length of the shortest edge path from each node to a node without out-edges.

    ``nodes`` has ``node``; ``edges`` has (src, dst), meaning src depends on
    dst. Nodes without out-edges are at 0; a node is at k + 1 when its
    nearest dependency is at k. Nodes that reach no such node (cycles only)
    get NULL. Breadth-first: each round extends the frontier by one step,
    until a round places nothing.

    A round writes only the nodes it places. The written pieces are merged
    when a piece is at most twice as large as the next one, so there are
    logarithmically many pieces and each node is rewritten as rarely.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct().checkpoint()
    with_out = edges.select(F.col("src").alias("node")).distinct()
    frontier = (nodes.select("node").distinct().join(with_out, "node", "left_anti")
                     .select("node", F.lit(0).alias("stage")).checkpoint())
    level, size = 0, frontier.count()
    pieces = [(size, frontier)]
    while size:
        level += 1
        step = (edges.join(frontier.select(F.col("node").alias("dst")), "dst")
                     .select(F.col("src").alias("node")).distinct())
        for _, placed in pieces:
            step = step.join(placed.select("node"), "node", "left_anti")
        frontier = step.select("node", F.lit(level).alias("stage")).checkpoint()
        size = frontier.count()
        if size:
            pieces.append((size, frontier))
        while len(pieces) > 1 and pieces[-2][0] <= 2 * pieces[-1][0]:
            (n, newer), (m, older) = pieces.pop(), pieces.pop()
            pieces.append((n + m, older.unionByName(newer).checkpoint()))
    placed = pieces[0][1]
    for _, piece in pieces[1:]:
        placed = placed.unionByName(piece)
    return nodes.select("node").distinct().join(placed, "node", "left")
