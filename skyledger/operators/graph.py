"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import use_shared_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (src, dst) with its component.

    Returns ``node`` and ``label``, the smallest node of the component; nodes
    without an edge to another node are left out, as are edges with a null end.
    Each round points the larger neighbours of every node, then the smaller
    ones, at the smallest of them, which ends in about log(n) rounds with every
    component a star.  A node with very many neighbours is never gathered in
    one place: only its smallest neighbour is looked up.
    """
    use_shared_checkpoint_dir(edges.sparkSession)

    def cut(links: DataFrame) -> tuple[DataFrame, tuple]:
        kept = links.where("src > dst").distinct().checkpoint()
        return kept, kept.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    links, seen = cut(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                      .where("src IS NOT NULL AND dst IS NOT NULL"))
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links, now = cut(small.unionByName(lowest.select("src", F.col("low").alias("dst"))))
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())
