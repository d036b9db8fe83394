"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import saved


def components(links: DataFrame) -> DataFrame:
    """Component of each node: ``node, root``, where root is the component's smallest node.

    ``links`` has the columns ``a`` and ``b`` (long). Repeated links, links of
    a node to itself and links in both directions are fine; links with a null
    end are left out. Each round every node takes the smallest label among its
    neighbours and then the label of that node, so the number of rounds grows
    with the logarithm of the longest path. Labels are written to the shared
    folder in every round; no link or node reaches the driver.
    """
    ends = links.where("a is not null and b is not null").select("a", "b")
    both = saved(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy(F.col("a").alias("near_node")).agg(F.min("root").alias("near_root")))
        lower = labels.join(near, F.col("node") == F.col("near_node")).select(
            "node", F.col("root").alias("old"), F.least("root", "near_root").alias("mid"))
        jump = labels.select(F.col("node").alias("jump_node"), F.col("root").alias("jump_root"))
        new = saved(lower.join(jump, F.col("mid") == F.col("jump_node"))
                    .select("node", "old", F.least("mid", "jump_root").alias("root")), "labels")
        labels = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return labels
