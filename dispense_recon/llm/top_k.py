"""Exact top-k inner product search using tiled matrix multiplication and a tree merge."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dispense_recon.llm.tasks import Columns, prepare_arrow_schema, to_list_array

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They never affect the result."""

    # Vector components per query block and per shard, e.g. 8,192 vectors of dimension 64.
    block_values: int = 1 << 19
    shard_values: int = 1 << 19
    # Number of partial top-k lists combined in each step of the tree merge.
    fan_in: int = 64


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` vectors with the highest inner product for each query.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored.
    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by the smaller id.
    With `exclude_self`, vectors that have the same id as the query are excluded.

    Each (query block, vector shard) pair is scored as one tile, so neither input has to fit in
    memory. If both inputs are integral, scores are exact longs clamped to that type's range;
    otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Duplicate vectors are ranked separately, while queries are
    deduplicated by id, keeping the smallest vector. The result is empty if either input is empty.
    """
    if k < 1 or tiling.fan_in < 2:
        raise ValueError(
            "k must be at least 1, and a merge must combine at least 2 lists"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = (
        _select_valid_vectors(queries, numeric_type)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    vectors = _select_valid_vectors(vectors, numeric_type)
    num_blocks = _estimate_num_partitions(queries, tiling.block_values)
    num_shards = _estimate_num_partitions(vectors, tiling.shard_values)

    # `rival` is the bitwise NOT of the id, so a descending sort breaks ties by the smaller id.
    schema = f"query_id long, shard long, best array<struct<score: {numeric_type}, rival: long>>"
    arrow_schema = prepare_arrow_schema(vectors.sparkSession, schema)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(
            _search_tile(query_block, shard, k, exclude_self), arrow_schema
        )

    tiled_queries = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    tiled_vectors = vectors.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_vectors.groupBy("block", "shard")
    )
    top_k_lists = tiles.applyInArrow(search_tile, schema)

    merged_top_k = F.slice(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
    )
    while num_shards > 1:
        parent_shard = F.expr(f"shard div {tiling.fan_in}").alias("shard")
        top_k_lists = top_k_lists.groupBy("query_id", parent_shard).agg(
            merged_top_k.alias("best")
        )
        num_shards = math.ceil(num_shards / tiling.fan_in)
    return top_k_lists.selectExpr(
        "query_id", "posexplode(best) AS (place, found)"
    ).selectExpr(
        "query_id", "place + 1 AS rank", "~found.rival AS vec_id", "found.score"
    )


def is_finite(vector: Column) -> Column:
    """Return whether all components are finite, or null if the vector or a component is null."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    return df.where(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    ).selectExpr(
        "CAST(vec_id AS long) AS id",
        f"CAST(embedding AS array<{numeric_type}>) AS vector",
    )


def _estimate_num_partitions(df: DataFrame, values_per_partition: int) -> int:
    row_count, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(row_count * (max_dim or 1) / values_per_partition), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.expr(f"explode(sequence(0L, {num_partitions - 1}L))")


def _search_tile(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Columns:
    shard = shard.sort_by("id")
    query_ids = query_block["id"].to_numpy()
    vector_ids = shard["id"].to_numpy()
    left = _to_matrix(query_block["vector"])
    right = _to_matrix(shard["vector"])
    score_type = left.dtype
    dim = min(left.shape[1], right.shape[1])
    left, right = _cast_for_exact_matmul(left[:, :dim], right[:, :dim])

    scores, inverted_ids, counts = [], [], []
    batch_size = max(_MAX_SCORES_PER_BATCH // len(vector_ids), 1)
    for start in range(0, len(left), batch_size):
        products = left[start : start + batch_size] @ right.T
        mask = (query_ids[start : start + batch_size, None] != vector_ids) | (
            not exclude_self
        )
        rows, columns = _top_k_indices(products, mask, k)
        scores.append(products[rows, columns])
        inverted_ids.append(~vector_ids[columns])
        counts.append(np.bincount(rows, minlength=len(products)))

    scores = np.concatenate(scores)
    if scores.dtype == object:
        scores = scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    matches = pa.record_batch(
        {"score": scores.astype(score_type), "rival": np.concatenate(inverted_ids)}
    )
    top_k_lists = to_list_array(matches.to_struct_array(), np.concatenate(counts))
    return {"query_id": query_ids, "shard": query_block["shard"], "best": top_k_lists}


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _cast_for_exact_matmul(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Cast to float64 for speed, or to Python ints if an integer score could reach 2**53."""
    doubles = [matrix.astype(np.float64) for matrix in (left, right)]
    score_bound = left.shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in doubles
    )
    if left.dtype.kind == "f" or score_bound < 2**53:
        return doubles
    return [left.astype(object), right.astype(object)]


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores where `mask` is true, highest first.

    Ties are broken by the lower column index.
    """
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(np.where(mask, scores, -np.inf), kth, axis=1)[
        :, kth, None
    ]
    rows, columns = np.nonzero((scores >= thresholds) & mask)
    order = np.argsort(-scores[rows, columns], kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order]
