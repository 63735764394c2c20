"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Every round lets each node take the smallest label among its neighbours and
    then the label of that label, so paths shorten by half or more. Rounds are
    written to the shared folder. Joins read stored tables on both sides, so
    Spark can split a label or node that holds a large part of the rows.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.where("a != b").select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near"))
                    .select(F.col("a").alias("node"), F.least("a", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = stored(labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                          F.least("label", "near").alias("label")), "labels")
        jump = stepped.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(stepped.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")), "labels")
        if labels.where("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
