"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.layout import save
from roadtally.operators.skew import skew_join


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its minimum reachable id as ``component``.

    The minimum node of each component is omitted. Even a long chain converges in a logarithmic number of
    iterations. Each iteration is written under ``checkpoint_dir``, and none collects a node's adjacency list.
    """
    id_columns = edges.columns
    oriented = edges.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    )
    step = 0
    while True:
        checkpointed = save(
            oriented.filter("high != low").distinct(), f"{checkpoint_dir}/step-{step}"
        )
        if _is_star_forest(checkpointed):
            return checkpointed.toDF("node", "component")
        oriented = _small_star(_large_star(checkpointed))
        step = step + 1


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND edges > 1").count() == 0
