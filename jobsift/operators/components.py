"""Connected components of a graph held in DataFrames.

Every node carries a parent, at first itself. Each round looks at the
grandparent of every neighbour and offers the smallest one to the node and to
the node's old parent, then lets every node adopt its own grandparent. Offering
to the old parent merges whole trees at once, so long chains in any order end
after a number of rounds that grows with the logarithm of their length. Rounds
go on until nothing changes.

The joins read checkpointed tables on both sides, so adaptive execution can
split the partition of a node with very many neighbours, and the minima are
combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import work_root


def star_links(members: DataFrame, group: str, node: str, salts: int = 32) -> DataFrame:
    """(src, dst) links that join all nodes of each group, one row per member.

    A node is linked to the smallest node of its share of the group, and these
    to the smallest of the group, so no task gets more than a share of a group
    that holds much of the table.
    """
    salted = members.select(F.col(group).alias("_group"), F.col(node).alias("_node"),
                            F.pmod(F.xxhash64(node), F.lit(salts)).alias("_salt"))
    shares = salted.groupBy("_group", "_salt").agg(F.min("_node").alias("_first"))
    tops = shares.groupBy("_group").agg(F.min("_first").alias("_top"))
    inner = salted.join(shares, ["_group", "_salt"]).select(
        F.col("_node").alias("src"), F.col("_first").alias("dst"))
    outer = shares.join(tops, "_group").select(
        F.col("_first").alias("src"), F.col("_top").alias("dst"))
    return inner.unionByName(outer).where("src <> dst")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node of the component.

    ``links`` has columns src and dst; only nodes with a link are returned.
    """
    work_root(links.sparkSession)  # make sure checkpoints have a home
    both = links.select("src", "dst").where("src <> dst")
    edges = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = edges.distinct().checkpoint()
    parents = (edges.groupBy("src").agg(F.min("dst").alias("low"))
               .select(F.col("src").alias("node"), F.least("src", "low").alias("parent"))
               .checkpoint())
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = parents.join(up, "parent").select("node", "parent", "grand").checkpoint()
        offers = (edges.join(grand.select(F.col("node").alias("dst"), "grand"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("grand").alias("offer")))
        offered = grand.join(offers, "node")
        lower = F.least("offer", "grand")
        news = offered.select("node", lower.alias("parent")).unionByName(
            offered.select(F.col("parent").alias("node"), lower.alias("parent")))
        news = news.groupBy("node").agg(F.min("parent").alias("new"))
        stepped = (parents.join(news, "node")
                   .select("node", F.least("parent", "new").alias("parent"),
                           (F.col("new") < F.col("parent")).alias("changed"))
                   .checkpoint())
        parents = stepped.select("node", "parent")
        if stepped.where("changed").isEmpty():
            return parents.withColumnRenamed("parent", "component")
