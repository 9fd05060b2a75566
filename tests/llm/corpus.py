"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from dispense_recon.specs import load_spec_sql

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc key_id key_text measures kept removed kept_text rate copies rows size node group ids"
    " verdict payload digest original section part id vector domain word _lookup_key_id a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result_df: DataFrame) -> list[tuple]:
    """Assert that filtering `documents` preserved the extra columns; return (doc_id, text) rows."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate text whose words are all distinct and do not occur for any other seed."""
    return " ".join(f"w{seed}x{i}" for i in range(num_words))


def make_repetitive_text(
    rng: random.Random, num_words: int, alphabet: str = "ab"
) -> str:
    """Generate highly repetitive text from a tiny vocabulary, with mixed whitespace separators."""
    separators = [" "] * 8 + ["\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]
    return "".join(
        rng.choice(alphabet) + rng.choice(separators) for _ in range(num_words)
    )


# Edge cases that every document operator must handle. IDs 0 to 999 are left free for tests.
EDGE_CASE_DOCUMENTS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c"),
    (1003, "one"),
    (1004, " Ünï\u00a0côde\x00 \x1c\x85 \u2028\U0001f9e4 İ e\u0301 \u0301 "),
    (None, make_unique_text(1005, 60)),
    (None, make_unique_text(1006, 60)),
    (None, None),
    (1007, make_unique_text(1007, 70)),
    (1007, make_unique_text(1007, 70)),
    (1007, make_unique_text(1008, 70)),
    (-(2**63), make_unique_text(1009, 55)),
    (2**63 - 1, make_unique_text(1010, 150_000)),
]


def run_corpus_spec(name: str, source_dir: str) -> pa.Table:
    """Run the named SQL spec against a directory of corpus tables and return the expected rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(load_spec_sql(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
