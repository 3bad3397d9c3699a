"""Connected components of the title / series-id graph.

Titles and series id texts are nodes; each show links its title to its series
id.  Links are followed until nothing changes, in a number of rounds that grows
with the logarithm of the longest chain (see ``components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.components import connected_components


def title_series_clusters(tvshow: DataFrame) -> DataFrame:
    """Each title with its cluster, named by the cluster's first title, and the cluster's size."""
    # A letter in front keeps titles and series ids with the same text apart.
    title, series = F.concat(F.lit("t"), "c00"), F.concat(F.lit("s"), "c12")
    nodes = connected_components(tvshow.select(title.alias("a"), series.alias("b")))
    titles = tvshow.where(F.col("c00").isNotNull()).select(F.col("c00").alias("title"), title.alias("node")).distinct()
    placed = titles.join(nodes, "node", "left").select("title", F.coalesce("component", "node").alias("component"))
    clusters = placed.groupBy("component").agg(F.min("title").alias("cluster"), F.count(F.lit(1)).alias("cluster_titles"))
    series_counts = nodes.where(F.col("node").startswith("s")).groupBy("component").agg(F.count(F.lit(1)).alias("cluster_series_ids"))
    return (
        placed.join(clusters, "component")
        .join(series_counts, "component", "left")
        .select("title", "cluster", "cluster_titles", F.coalesce("cluster_series_ids", F.lit(0)).cast("bigint").alias("cluster_series_ids"))
    )
