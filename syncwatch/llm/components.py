"""Connected components of a graph of document ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm.frames import prepare_join_side
from syncwatch.scratch import checkpoint_dataframe


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every id has exactly one label and no label has an edge to a smaller id."""
    endpoints = edges.selectExpr(
        "stack(2, id, 1, 0, label, 0, 1) AS (node, outgoing, incoming)"
    )
    roles = endpoints.groupBy("node").agg(
        (F.sum("outgoing") + F.max("incoming")).alias("roles")
    )
    return roles.filter("roles > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their smallest neighbours, preserving connectivity."""
    parents, _ = prepare_join_side(
        edges.groupBy("id").agg(F.min("label").alias("parent"))
    )
    joined = edges.join(parents, "id").join(
        parents.toDF("label", "label_parent"), "label", "left"
    )
    # Pointer jumping: the edge from an id to its own parent is redirected to its grandparent.
    src = F.when(F.col("label") == F.col("parent"), F.col("id")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("label_parent", "label")
    return joined.select(
        F.greatest(src, dst).alias("id"), F.least(src, dst).alias("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` to the smallest id in its component (`label`), omitting the smallest itself.

    Each row of `edges` must satisfy `label <= id`. Every iteration halves the path lengths and is
    checkpointed. The edges of high-degree nodes are only aggregated or joined, never collected.
    """
    while True:
        edges = checkpoint_dataframe(
            edges.select("id", "label").filter("id != label").distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _contract_edges(edges)
