"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized in the shared scratch directory, so query plans stay short and
losing an executor costs at most the current iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.joins import lookup_join
from dispense_recon.sources.workspace import materialize


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` from every `node` that has one and return its `ending`, `root` and `hops`.

    `ending` is `root` if the last node has no parent and `dangling` if its parent does not exist;
    the `root` column holds that last node in both cases. A path that never terminates is a `cycle`
    and has a null root.

    Uses pointer jumping: each iteration extends a path by the path from its current endpoint,
    doubling its length. If an iteration resolves no paths, no terminating path is that long or
    longer, so all remaining paths are cycles.
    """
    parents = nodes.selectExpr("node AS parent", "parent IS NULL AS is_root")
    first_hop = lookup_join(
        nodes.where("parent IS NOT NULL"), parents, ["parent"], "left"
    ).selectExpr(
        "node",
        "CASE WHEN is_root IS NULL THEN 'dangling' WHEN is_root THEN 'root' END AS ending",
        "IF(is_root IS NULL, node, parent) AS reached",
        "IF(is_root IS NULL, 0L, 1L) AS hops",
    )
    frontier = materialize(first_hop, "paths")
    paths = frontier
    while _is_partially_resolved(frontier):
        next_segments = paths.selectExpr(
            "node AS reached",
            "ending AS far_ending",
            "reached AS far_end",
            "hops AS more_hops",
        )
        extended = lookup_join(
            frontier.where("ending IS NULL"), next_segments, ["reached"]
        ).selectExpr(
            "node",
            "far_ending AS ending",
            "far_end AS reached",
            "hops + more_hops AS hops",
        )
        frontier = materialize(extended, "paths")
        paths = paths.where("ending IS NOT NULL").unionByName(frontier)
    return paths.selectExpr(
        "node",
        "coalesce(ending, 'cycle') AS ending",
        "IF(ending IS NULL, NULL, reached) AS root",
        "IF(ending IS NULL, NULL, hops) AS hops",
    )


def _is_partially_resolved(paths: DataFrame) -> bool:
    return paths.selectExpr("count(ending) BETWEEN 1 AND count(*) - 1").first()[0]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every `node` with `component`, the representative node of its connected component.

    `edges` has the columns `a` and `b`. Uses randomized contraction: each iteration maps every node
    to the lowest-hash node among itself and its neighbours, which shrinks any graph by a constant
    factor on average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    This is an aggregation, so high-degree nodes do not cause skew. Each hash seed is used for two
    iterations, which fully contracts a star of any size.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        representative = F.expr(
            f"min_by(choice, xxhash64(choice, {len(mappings) // 2})) AS component"
        )
        mapping = materialize(neighbours.groupBy("node").agg(representative), "merges")
        mappings.append(mapping)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    initial_labels = nodes.withColumn("component", F.col("node"))
    return reduce(
        lambda labels, mapping: _relabel_nodes(labels, "component", mapping),
        mappings,
        initial_labels,
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct(), "edges")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
