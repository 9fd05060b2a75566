"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, allowing AQE skew join optimization.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits the skewed
    partitions of `df`. It skips the split when the join shares its shuffle with an upstream or
    downstream aggregation, as it would after deduplicating the lookup table by its keys. Joining
    on copies of the keys forces a separate shuffle for the join.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{_copy_column_sql(key)} = {_copy_column_sql(alias)}"
        for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose keys are in `lookup_df`. Nulls never match."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_keys, keys, "left").fillna({flag_col: False})


def find_rows_not_in_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the distinct rows found in some but not all tables, using null-safe equality."""
    tagged = (
        table.withColumn("_table", F.lit(index)) for index, table in enumerate(tables)
    )
    grouped = reduce(DataFrame.unionByName, tagged).groupBy(*tables[0].columns)
    table_counts = grouped.agg(F.size(F.collect_set("_table")).alias("_holders"))
    return table_counts.where(F.col("_holders") < len(tables)).drop("_holders")


def cross_join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct rows of `calendar`, such as the days or runs to report.

    The calendar is sent to the tasks as a single array, so it must not grow with the data.
    """
    calendar_array = calendar.agg(F.collect_set(F.struct(*calendar.columns))).scalar()
    exploded = df.withColumn("_entries", calendar_array).selectExpr(
        "* EXCEPT (_entries)", "explode_outer(_entries) AS _entry"
    )
    return exploded.where("_entry IS NOT NULL").selectExpr(
        "* EXCEPT (_entry)", "_entry.*"
    )


def _copy_column_sql(column: str) -> str:
    return f"IF({column} IS NULL, NULL, {column})"
