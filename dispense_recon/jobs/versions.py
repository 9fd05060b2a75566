"""Store all transaction versions in a table bucketed by transaction number.

Selecting the current versions is otherwise the largest shuffle of every job. Bucketing co-locates
all versions of a transaction, so each version is shuffled only once, at load time.
"""

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import interval_literal, timestamp_ntz_literal
from dispense_recon.operators.versions import VERSION_KEY, distinct_versions
from dispense_recon.sources.schemas import CRIB_TRANSACTIONS, to_ddl
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import Folder

_VERSIONS_DIR = "versions"
# A load's watermark is recorded here only after all its rows are written.
_LOADS_TABLE = TableLayout(
    f"{_VERSIONS_DIR}/loads", {"until": "timestamp_ntz"}, (), ("until",)
)


def load_versions(
    tables: SourceTables,
    output: str,
    buckets: int | None = None,
    overlap: timedelta = timedelta(days=1),
) -> DataFrame:
    """Append the versions received since the last load, and return all stored versions.

    The load is idempotent: each version is stored once, even after a rerun or an interrupted load.

    Args:
        buckets: Number of buckets, which sets the read parallelism. Defaults to the number of
            shuffle partitions. It is fixed by the first load, so allow for years of growth.
        overlap: Lookback before the last load's `received_ts` watermark, to catch rows that the
            database had timestamped but not yet made visible.
    """
    spark = tables.checked("crib_transactions").spark
    requested_buckets = str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    stored_buckets = Folder(spark, f"{output}/{_VERSIONS_DIR}").note_once(
        "buckets", requested_buckets
    )
    if buckets and stored_buckets != requested_buckets:
        raise ValueError(
            f"the versions in {output} lie in {stored_buckets} buckets, not in {buckets}"
        )

    loads = _LOADS_TABLE.at(spark, output)
    table_name = _register_bucketed_table(spark, output)
    (watermark,) = loads.read().agg(F.max("until")).first()
    is_recent = (
        F.col("received_ts")
        >= timestamp_ntz_literal(watermark) - interval_literal(overlap)
        if watermark
        else F.lit(True)
    )
    incoming = tables["crib_transactions"].where(is_recent)
    stored = spark.table(table_name).where(is_recent)
    new_versions = incoming.join(
        stored.select(*VERSION_KEY), list(VERSION_KEY), "left_anti"
    )
    # The bucketing shuffle also co-locates the duplicates of a version for deduplication.
    bucketed = new_versions.repartition(int(stored_buckets), "trans_number")
    distinct_versions(bucketed).select(*CRIB_TRANSACTIONS).write.insertInto(table_name)
    loads.append(incoming.agg(F.max("received_ts").alias("until")))
    return spark.table(table_name)


def with_stored_versions(tables: SourceTables, output: str) -> SourceTables:
    """Return `tables` with its transactions replaced by the versions stored in `output`."""
    stored = tables.spark.table(_register_bucketed_table(tables.spark, output))
    return tables.substituting(crib_transactions=stored)


def _register_bucketed_table(spark: SparkSession, output: str) -> str:
    """Register an external table and return its name; Spark only sees bucketing via the catalog."""
    folder = Folder(spark, f"{output}/{_VERSIONS_DIR}")
    if (buckets := folder.noted("buckets")) is None:
        raise FileNotFoundError(f"no versions have been loaded into {output}")
    table_name = (
        f"crib_versions_{hashlib.sha256(folder.address().encode()).hexdigest()[:16]}"
    )
    if not spark.catalog.tableExists(table_name):
        location = f"{folder.address()}/rows".replace("\\", "\\\\").replace("'", "\\'")
        folder.make("rows")
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(CRIB_TRANSACTIONS)}) USING parquet"
            f" CLUSTERED BY (trans_number) SORTED BY (trans_number) INTO {buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
    spark.catalog.refreshTable(table_name)
    return table_name
