"""Size-bounded stratified sampling for classifier training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_class(
    df: DataFrame,
    label_column: str,
    row_hash: Column,
    class_sizes: Mapping[str, int],
    max_rows: int,
) -> DataFrame:
    """Sample the `max_rows` distinct rows with the lowest 64-bit hashes per class, ranked in `lot`.

    `class_sizes` holds the approximate distinct row count of each class. Rows whose hash is far too
    high to be selected are filtered out before the shuffle, so a task receives only about twice the
    sample size per class, however large the class is.
    """
    class_fractions = (
        (label, (2 * max_rows + 50) / size) for label, size in class_sizes.items()
    )
    fraction_map = F.create_map(
        *(F.lit(item) for pair in class_fractions for item in pair)
    )
    candidates_df = df.where(
        row_hash / 2.0**64 + 0.5
        <= fraction_map.cast("map<string, double>")[F.col(label_column)]
    )
    hash_rank = F.row_number().over(Window.partitionBy(label_column).orderBy(row_hash))
    return (
        candidates_df.distinct()
        .withColumn("lot", hash_rank)
        .where(F.col("lot") <= max_rows)
    )
