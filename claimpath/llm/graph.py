"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for the ids in ``links(a, b)``.

    Each round points every id at the smallest id next to it and follows the
    pointers once more, so paths shrink geometrically.  The aggregates combine
    on the map side; an id with very many links costs one row per task.  Ids
    without links are not returned.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").where("a <> b")
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")) \
        .select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        around = both.join(labels.select(F.col("id").alias("b"), "component"), "b") \
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(around, "id") \
            .select("id", F.least("component", "near").alias("target"),
                    F.col("component").alias("before"))
        hop = labels.select(F.col("id").alias("target"), F.col("component").alias("next"))
        moved = closer.join(hop, "target") \
            .select("id", F.least("target", "next").alias("component"), "before").checkpoint()
        changed = not moved.where("component <> before").isEmpty()
        labels = moved.select("id", "component")
        if not changed:
            return labels
