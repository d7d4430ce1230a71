"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and every step is either an aggregation with a map-side combine or a join that Spark can
split under skew, so a single component may contain any fraction of the nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.scratch import store
from macroloom.operators.skew import join_summary
from macroloom.storage import Folder


def connected_components(links: DataFrame, folder: Folder) -> DataFrame:
    """Return (node, root) for each non-root node in the edge list (a, b). A component's root is its smallest node."""
    edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    for iteration in count():
        edges = store(folder, f"edges-{iteration}", _small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_summary(edges, min_roots, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_summary(edges, min_roots, "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("is_root").alias("always_root")
    )
    return degrees.filter("degree > 1 and always_root = 0").count() == 0
