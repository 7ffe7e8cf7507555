"""Connected components of a large graph of document pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges (a, b)``; the root is the
    smallest node of its component.

    Each round gives every node the smallest root among its own and its neighbours', then the
    root of that root, so chains shorten by more than half. Labels are written after each
    round; only the number of changed ones comes back."""
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("root"), F.lit(True).alias("changed")
    ))
    while labels.where("changed").limit(1).count():
        seen = both.join(labels.select(F.col("node").alias("b"), "root"), "b")
        near = seen.groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        low = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        labels = cut_lineage(low.join(up, "root").select(
            "node", F.least("root", "above").alias("root"), (F.least("root", "above") < F.col("old")).alias("changed")
        ))
    return labels.select("node", "root")
