"""Fuzzy string matching by edit distance that avoids a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.joins import lookup_join


def find_fuzzy_matches(
    input_df: DataFrame,
    known_df: DataFrame,
    group: Sequence[str],
    max_distance: int = 1,
) -> DataFrame:
    """Match each input `text` to every `known_text` in its group within `max_distance` edits.

    `distance` is the Levenshtein distance over code points. Two strings within the limit become
    equal after deleting at most `max_distance` characters from each, so an equi-join on these
    deletion variants finds every pair. Each variant matches few strings regardless of input size,
    but a string has about `length ** max_distance` variants. Null strings never match.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    input_df, known_df = (
        df.select(*group, "text").dropna().distinct() for df in (input_df, known_df)
    )
    variants_df = _hash_deletion_variants(
        known_df, input_df, group, max_distance
    ).withColumnRenamed("text", "known_text")
    pairs_df = _hash_deletion_variants(input_df, known_df, group, max_distance).join(
        variants_df, [*group, "remain"]
    )
    distance = F.levenshtein("text", "known_text", max_distance)
    return (
        pairs_df.drop("remain")
        .distinct()
        .withColumn("distance", distance)
        .where("distance >= 0")
    )


def _hash_deletion_variants(
    df: DataFrame, other_df: DataFrame, group: Sequence[str], max_distance: int
) -> DataFrame:
    """Hash deletion variants into `remain`, for strings close in length to any in `other_df`."""
    length_range = F.sequence(
        F.length("text") - max_distance, F.length("text") + max_distance
    )
    lengths_df = other_df.select(
        *group, F.explode(length_range).alias("length")
    ).distinct()
    seed_df = df.selectExpr(
        "*", "length(text) AS length", "text AS remain", "1 AS place"
    )
    variants_df = lookup_join(seed_df, lengths_df, [*group, "length"], "left_semi")
    for _ in range(max_distance):
        # Positions never decrease, so each combination is generated once. Deleting past the end is a no-op.
        position = F.explode(F.sequence("place", F.length("remain") + 1))
        variant = F.overlay("remain", F.lit(""), "place", 1)
        variants_df = variants_df.withColumn("place", position).withColumn(
            "remain", variant
        )
    return variants_df.select(*group, "text", F.xxhash64("remain").alias("remain"))
