"""Connected components by iterative graph contraction, without loading a component into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``node`` and ``other``.

    A component's label is its minimum node ID, and that node is omitted from the output. Each
    iteration labels every node with the minimum ID among itself and its neighbours, then merges
    nodes with the same label. Hashed IDs converge in a few iterations; IDs that increase along a
    chain take many.
    """
    edge_cols = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    label_history = []
    while True:
        edges = materialize(
            edges.filter("node != other").select(edge_cols).distinct(), "edges"
        )
        if edges.isEmpty():
            break
        labels = materialize(
            edges.groupBy("node").agg(F.min("other").alias("component")), "names"
        )
        edges = _relabel_nodes(_relabel_nodes(edges, "node", labels), "other", labels)
        label_history.append(labels)

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        unchanged = components.join(labels, "node", "left_anti")
        components = materialize(
            _relabel_nodes(labels, "component", components).unionByName(unchanged),
            "components",
        )
    return components


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)
