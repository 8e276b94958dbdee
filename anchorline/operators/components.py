"""Distributed connected components for graphs of any size and topology."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, when, xxhash64

from anchorline.operators.lanes import lookup_join, with_group_totals
from anchorline.sources.workspace import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and component `label` for each node with an edge (`a`, `b`) to another node.

    Two nodes share a label if and only if they are connected; the label is an arbitrary node in
    their component. Each iteration merges every node into the node with the smallest hash within
    two hops (local contraction: Lacki, Mirrokni and Wlodarczyk, 2018). A star contracts in one
    iteration and a path shrinks by a constant factor, so the number of iterations is logarithmic
    in the length of the longest path.
    """
    with scratch("components") as checkpoint:
        label_maps = []
        edges = checkpoint(_deduplicate_edges(edges))
        for seed in count():
            label_maps.append(checkpoint(_pick_labels(edges, seed)))
            relabelled = _relabel(
                _relabel(edges, "a", "b", label_maps[-1]), "b", "a", label_maps[-1]
            )
            edges = checkpoint(
                _deduplicate_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
            )
            if edges.isEmpty():
                break

        labels = label_maps.pop()
        while label_maps:
            labels = _relabel(label_maps.pop(), "label", "node", labels)
            labels = labels.selectExpr("node", "new_label AS label")
            if label_maps:
                labels = checkpoint(labels)
        return materialize(labels, "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    adjacency = edges.withColumn(
        "label", when(hash_node("a") < hash_node("b"), edges.a).otherwise(edges.b)
    )
    adjacency = adjacency.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "label"
    )
    min_hash_label = min_by("label", hash_node("label")).alias("best")
    two_hop_labels = with_group_totals(
        adjacency, ["neighbour"], "node", [min_hash_label]
    )
    return two_hop_labels.groupBy("node").agg(
        min_by("best", hash_node("best")).alias("label")
    )


def _relabel(df: DataFrame, column: str, salt_key: str, labels: DataFrame) -> DataFrame:
    """Add `new_<column>` with the label of the node in `column`, defaulting to the node itself."""
    output_col = f"new_{column}"
    labels = labels.selectExpr(f"node AS {column}", f"label AS {output_col}")
    joined = lookup_join(df, labels, [column], salt_key, "left")
    return joined.withColumn(output_col, coalesce(output_col, column))
