"""Count item co-occurrences in baskets without exploding large baskets into pairs.

If X is the binary basket-by-item matrix, the counts are X^T X, computed as the sum of two exact
parts. Small baskets have few pairs, so they are exploded and counted directly. Large baskets, such
as a full day on a shared badge, use tiled matrix multiplication: each tile has a bounded size and
produces one count per item pair for thousands of baskets at once.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.joins import lookup_join
from dispense_recon.sources.workspace import materialize


def count_co_occurrences(
    df: DataFrame,
    basket_key: Sequence[str],
    min_baskets: int,
    max_small_basket_size: int = 64,
    tile_size: int = 2048,
) -> DataFrame:
    """Return counts and `lift` for pairs `item_a` < `item_b` in at least `min_baskets` baskets.

    Args:
        df: Rows with non-null `basket_key` and `item` columns. Duplicates are ignored.
        max_small_basket_size: Maximum number of items in a basket that is counted directly.
        tile_size: Approximate number of baskets and items along each side of a tile.
    """
    # Items are distinct within a basket, so the catalogue size bounds each window partition.
    basket_window = f"PARTITION BY {', '.join(basket_key)}"
    with_basket_size = (
        df.select(*basket_key, "item")
        .distinct()
        .selectExpr(
            "*",
            f"count(*) OVER ({basket_window}) AS size",
            f"item = min(item) OVER ({basket_window}) AS opens",
        )
    )
    basket_items = materialize(with_basket_size, "baskets")
    num_baskets, num_large_baskets, num_large_basket_items = basket_items.selectExpr(
        "count_if(opens)",
        f"count_if(opens AND size > {max_small_basket_size})",
        f"approx_count_distinct(IF(size > {max_small_basket_size}, item, NULL))",
    ).first()

    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_baskets)
    )
    eligible = lookup_join(basket_items, frequent_items.select("item"), ["item"])
    partial_counts = _count_pairs_directly(
        eligible.where(f"size <= {max_small_basket_size}"), basket_key
    )
    if num_large_baskets:
        num_row_blocks, num_col_blocks = (
            math.ceil(n / tile_size)
            for n in (num_large_baskets, num_large_basket_items)
        )
        large_baskets = eligible.where(f"size > {max_small_basket_size}")
        partial_counts = partial_counts.unionByName(
            _count_pairs_tiled(
                large_baskets, basket_key, num_row_blocks, num_col_blocks
            )
        )

    pairs = partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets_both")
    )
    pairs = pairs.where(F.col("baskets_both") >= min_baskets)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    return pairs.selectExpr(
        "*", f"baskets_both / baskets_a * {num_baskets} / baskets_b AS lift"
    )


def _count_pairs_directly(
    basket_items: DataFrame, basket_key: Sequence[str]
) -> DataFrame:
    return (
        basket_items.groupBy(*basket_key)
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
        .withColumn("baskets", F.lit(1).cast("bigint"))
    )


def _count_pairs_tiled(
    basket_items: DataFrame,
    basket_key: Sequence[str],
    num_row_blocks: int,
    num_col_blocks: int,
) -> DataFrame:
    """Count item pairs by tiled matrix multiplication.

    Baskets are hashed into row blocks (`band`) and items into column blocks (`lane`). A tile covers
    one row block and up to two column blocks.
    """

    def count_tile_pairs(tile_key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        _, low_block, high_block = tile_key
        row_idx = tile_pdf.groupby(list(basket_key)).ngroup().to_numpy()
        col_idx, items = pd.factorize(tile_pdf["item"], sort=True)
        matrix = np.zeros((row_idx.max() + 1, len(items)), dtype=np.float32)
        matrix[row_idx, col_idx] = 1
        counts = np.triu(matrix.T @ matrix, 1)
        if low_block != high_block:
            # Avoid double counting: pairs within a column block belong to its diagonal tile.
            item_blocks = tile_pdf["lane"].groupby(col_idx).first().to_numpy()
            counts[item_blocks[:, None] == item_blocks] = 0
        a, b = counts.nonzero()
        return pd.DataFrame(
            {
                "item_a": items[a],
                "item_b": items[b],
                "baskets": counts[a, b].astype(np.int64),
            }
        )

    tiled = basket_items.selectExpr(
        *basket_key,
        "item",
        f"pmod(xxhash64({', '.join(basket_key)}), {num_row_blocks}) AS band",
        f"pmod(xxhash64(item), {num_col_blocks}) AS lane",
        f"explode(sequence(0L, {num_col_blocks - 1})) AS other",
    ).selectExpr(
        "* EXCEPT (other)", "least(lane, other) AS low", "greatest(lane, other) AS high"
    )
    return tiled.groupBy("band", "low", "high").applyInPandas(
        count_tile_pairs, "item_a string, item_b string, baskets bigint"
    )
