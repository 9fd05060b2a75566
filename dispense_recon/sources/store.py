"""Partitioned Parquet tables that jobs maintain in their output directory.

Partitions are only ever replaced through Spark's dynamic partition overwrite, so writes are safe
to retry after a failure. The only files this module deletes directly are placeholders written by
the same call.
"""

from __future__ import annotations

from collections.abc import Collection, Container
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.sources.schemas import Schema, to_ddl
from dispense_recon.sources.workspace import Folder

_PARTITION_PARSERS = {"date": date.fromisoformat, "bigint": int, "string": unquote}
# The value Spark uses in the directory name of a null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Attributes:
        name: The table's subdirectory within the output directory.
        schema: All columns, including the partition columns.
        partition_by: The partition columns.
        sort_by: The sort order within each file, which enables data skipping on these columns.
            At least one of them must be non-null in every row.
        keep_together: SQL expression for the clustering key used to split a large partition into
            files, so that rows read together are not scattered across all of them.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...]
    keep_together: str = "0"

    def at(self, spark: SparkSession, output_dir: str) -> StoredTable:
        """Return the table with this layout under `output_dir`."""
        return StoredTable(spark, f"{output_dir}/{self.name}", self)


@dataclass(frozen=True)
class StoredTable:
    """A table in an output directory. It need not exist yet.

    Spark cannot write an empty partition, so a partition is truncated by overwriting it with a
    placeholder row of nulls and then deleting that file. If a job fails between the two steps,
    `read` filters out the placeholder row and the rerun removes it.
    """

    spark: SparkSession
    path: str
    layout: TableLayout

    def read(self, partition_values: Container | None = None) -> DataFrame:
        """Read the table's current rows.

        Args:
            partition_values: Values of the first partition column to read. Other partitions are
                pruned without listing their files.
        """
        if partition_values is not None:
            return self.read_folders(self.partitions(partition_values))
        return self.read_folders([""] if Folder(self.spark, self.path).exists() else [])

    def read_folders(self, subdirs: Collection[str]) -> DataFrame:
        """Read the rows under the given subdirectories of the table."""
        schema = self.layout.schema
        paths = [f"{self.path}/{name}" for name in subdirs]
        if not paths:
            return pad_to_schema(self.spark.range(0), schema)
        df = (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        is_not_placeholder = " OR ".join(
            f"{column} IS NOT NULL" for column in self.layout.sort_by
        )
        return df.where(is_not_placeholder).selectExpr(*schema)

    def partitions(self, partition_values: Container | None = None) -> list[str]:
        """List the top-level partition directories, optionally limited to `partition_values`."""
        table_dir = Folder(self.spark, self.path)
        prefix = f"{self.layout.partition_by[0]}="
        if isinstance(partition_values, Collection):
            names = (
                f"{prefix}{_NULL_PARTITION if value is None else value}"
                for value in partition_values
            )
            return list(filter(table_dir.exists, names))
        return [
            name
            for name in table_dir.names()
            if name.startswith(prefix)
            and (
                partition_values is None
                or self.partition_value(name) in partition_values
            )
        ]

    def partition_value(self, dir_name: str) -> Any:
        """Parse the partition value from a `<column>=<value>` directory name."""
        column, _, raw_value = dir_name.partition("=")
        parse = _PARTITION_PARSERS[self.layout.schema[column]]
        return None if raw_value == _NULL_PARTITION else parse(raw_value)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        writer = self._sorted(df.selectExpr(*self.layout.schema)).write
        writer.parquet(self.path, "append", list(self.layout.partition_by))

    def write(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        Args:
            gather: Rebalance by the partition columns first, so that each task does not write a
                file to every partition. Spark still splits large partitions across tasks.
        """
        layout = self.layout
        if not layout.partition_by:
            raise ValueError(
                f"{layout.name} has no partitions, so it can only be appended to"
            )
        df = df.selectExpr(*layout.schema)
        if gather:
            keyed_df = df.selectExpr("*", f"{layout.keep_together} AS _together")
            df = keyed_df.hint("rebalance", *layout.partition_by, "_together").drop(
                "_together"
            )
        writer = self._sorted(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(layout.partition_by))

    def replace(
        self,
        df: DataFrame,
        partition_values: Container | None = None,
        partition_keys: Container | None = None,
    ) -> None:
        """Overwrite like `write`, and also truncate in-scope partitions that receive no rows.

        Args:
            partition_values: Values of the first partition column that are in scope. Defaults to
                all.
            partition_keys: Tuples of all partition column values, which narrow the scope further.
        """
        table_dir, partition_dirs = Folder(self.spark, self.path), self.partitions(
            partition_values
        )
        for column in self.layout.partition_by[1:]:
            children = (
                (name, entry)
                for name in partition_dirs
                for entry in table_dir.names(name)
            )
            partition_dirs = [
                f"{name}/{entry}"
                for name, entry in children
                if entry.startswith(f"{column}=")
            ]
        keys_by_dir = {
            name: tuple(map(self.partition_value, name.split("/")))
            for name in partition_dirs
        }
        target_dirs = (
            name
            for name, key in keys_by_dir.items()
            if partition_keys is None or key in partition_keys
        )
        # New files get new names, so if a sampled file survives, its partition was not overwritten.
        sample_files = {name: table_dir.any_entry_of(name) for name in target_dirs}
        self.write(df)
        if stale_dirs := [
            name
            for name, file in sample_files.items()
            if file and table_dir.exists(file)
        ]:
            self.write(self._placeholders([keys_by_dir[name] for name in stale_dirs]))
            for name in stale_dirs:
                table_dir.take_back_placeholder(name)

    def _placeholders(self, partition_keys: list[tuple]) -> DataFrame:
        values = F.lit([list(map(str, key)) for key in partition_keys])
        columns = (
            f"key[{index}] AS {name}"
            for index, name in enumerate(self.layout.partition_by)
        )
        keys_df = (
            self.spark.range(1)
            .select(F.explode(values).alias("key"))
            .selectExpr(*columns)
        )
        return pad_to_schema(keys_df, self.layout.schema)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.layout.partition_by, *self.layout.sort_by)


def pad_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
