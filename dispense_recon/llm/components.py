"""Find the connected components of a graph."""

from pyspark.sql import DataFrame

from dispense_recon.llm.tasks import settle
from dispense_recon.operators.graphs import connected_components


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with the representative node of its `component`.

    Edges are always contracted in distributed passes, regardless of the size of the graph.
    """
    edges = settle(edges.select("a", "b"), "links")
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    return settle(connected_components(nodes, edges), "components")
