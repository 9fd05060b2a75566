"""Write, list and read files with custom names on the executors.

Spark's writers generate their own file names, and the driver commits every partition. With one
file per tenant and day, that means millions of calls from one machine. Here, each task writes its
file under a unique temporary name in `_staging/` and then moves it to the final path. Readers see
either the old file or the new one. Every task attempt moves the same bytes to the same path, so
retries and speculative execution are idempotent.

Executors access storage through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure, and
reads credentials from the executor environment.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dispense_recon.session import configure_worker_python_path
from dispense_recon.sources.schemas import Schema, to_ddl
from dispense_recon.sources.workspace import Folder, materialize

STAGING_DIR = "_staging"
# Metadata recorded for each written file. The path is relative to the tree's root.
FILE_METADATA_SCHEMA: Schema = {
    "file_path": "string",
    "file_bytes": "bigint",
    "file_sha256": "string",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Read block size in bytes, which is also the maximum record length.
_READ_BYTES = 32 << 20
# Creating a parser or passing a batch to Spark costs more than processing a small file, so files
# are batched. Only files up to `_SMALL_FILE_BYTES` are parsed together.
_FILE_BATCH_SIZE = 256
_SMALL_FILE_BYTES = _READ_BYTES // _FILE_BATCH_SIZE
# Matches non-blank, newline-terminated lines in which quotes open only at the start of a field.
# In such input, every unquoted line feed terminates exactly one record.
_PLAIN_LINES = re.compile(rb'(?:(?:[^"\r\n]++|(?<![^,\n"])"[^"]*+")++\n)*+')

Batches = Iterator[pa.RecordBatch]
# (index of each record's file in the path list, record number within that file, records)
ParsedBatch = tuple[np.ndarray, np.ndarray, pa.RecordBatch]


@dataclass(frozen=True)
class FileTree:
    """The files under a root directory. Stores only the root URI, so it can be sent to tasks."""

    address: str

    @classmethod
    def at(cls, spark: SparkSession, root_dir: str) -> Self:
        """Create a tree at `root_dir`, resolved as Spark would. The directory need not exist."""
        configure_worker_python_path(spark)
        return cls(Folder(spark, root_dir).address())

    def write(
        self,
        lines_df: DataFrame,
        key_cols: Sequence[str],
        sort_cols: Sequence[str],
        path: Column,
    ) -> DataFrame:
        """Write each group's `line` values to a single file, overwriting any existing file.

        Returns `key_cols` and the `FILE_METADATA_SCHEMA` columns for each file. Files are streamed
        in batches, but each has a single writer, so this is the only shuffle where a skewed group
        cannot be split.

        Args:
            sort_cols: Columns that define a total order over a file's lines.
            path: The file path, derived from `key_cols` and unique per group.
        """
        encoded_line = F.concat("line", F.lit("\n")).cast("binary").alias("line")
        sorted_df = lines_df.repartition(
            _num_partitions(lines_df), *key_cols
        ).sortWithinPartitions(*key_cols, *sort_cols)
        output_df = sorted_df.select(*key_cols, path.alias("file_path"), encoded_line)
        return materialize(
            _map_partitions(
                output_df, self._write_files, key_cols, FILE_METADATA_SCHEMA
            ),
            "written-files",
        )

    def files_in(self, spark: SparkSession, subdirs: Sequence[str]) -> DataFrame:
        """Recursively list each `file_path` under `subdirs`, in parallel on the executors."""
        subdir_col = F.explode(F.lit(list(subdirs)).cast("array<string>")).alias(
            "subfolder"
        )
        subdirs_df = spark.range(1).select(subdir_col).repartition(max(len(subdirs), 1))
        return _map_partitions(
            subdirs_df, self._list_files, (), {"file_path": "string"}
        )

    def read_csv(
        self, files_df: DataFrame, key_cols: Sequence[str], schema: Schema
    ) -> DataFrame:
        """Read each `file_path` as CSV, adding the file's `key_cols` and a 1-based `line_number`.

        Fails if a file is missing or if its header or values do not match `schema`.
        """
        repartitioned_df = files_df.select(*key_cols, "file_path").repartition(
            _num_partitions(files_df), "file_path"
        )
        read_records = partial(
            self._read_records,
            fields=to_arrow_schema(StructType.fromDDL(to_ddl(schema))),
        )
        return _map_partitions(
            repartitioned_df,
            read_records,
            key_cols,
            {"line_number": "bigint", **schema},
        )

    def damaged(self, files_df: DataFrame) -> DataFrame:
        """Verify checksums and return the failing rows, with `defect` of `missing` or `changed`."""
        repartitioned_df = files_df.repartition(_num_partitions(files_df), "file_path")
        checked_df = _map_partitions(
            repartitioned_df, self._check_files, files_df.columns, {"defect": "string"}
        )
        return checked_df.where("defect IS NOT NULL")

    def empty_partitions(self, partitions_df: DataFrame) -> None:
        """Truncate the `<column>=<value>/...` partitions listed in a materialized DataFrame.

        As in `StoredTable`, Spark overwrites each partition with a placeholder that is then
        deleted. Placeholder names carry a marker unique to this call, and only files with that
        marker are deleted directly.
        """
        partition_cols = partitions_df.columns
        mark = f"placeholder-{uuid.uuid4().hex}"
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": mark,
        }
        writer = (
            partitions_df.withColumn("line", F.lit(""))
            .write.options(**options)
            .partitionBy(*partition_cols)
        )
        writer.mode("overwrite").text(self.address)
        path_segments = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in partition_cols
        )
        subdirs_df = partitions_df.select(
            F.concat_ws("/", *path_segments).alias("subfolder")
        )
        delete_placeholders = partial(self._take_back, mark=mark)
        _map_partitions(
            subdirs_df, delete_placeholders, (), {"file_path": "string"}
        ).count()

    def change_extension(self, spark: SparkSession, old: str, new: str) -> None:
        """Change the extension of the non-empty files that Spark just wrote to this new tree.

        A retried task skips files that have already been renamed.
        """
        files_df = self.files_in(spark, [""]).where(F.col("file_path").endswith(old))
        repartitioned_df = files_df.repartition(_num_partitions(files_df), "file_path")
        rename_files = partial(self._rename_files, old=old, new=new)
        _map_partitions(
            repartitioned_df, rename_files, (), {"file_path": "string"}
        ).count()

    def publish(self, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Atomically write `chunks` to a file and return its size and SHA-256 digest."""
        filesystem, root = _opened(self.address)
        staging_path = f"{root}/{STAGING_DIR}/{uuid.uuid4().hex}"
        target_path = f"{root}/{path}"
        for file_path in (staging_path, target_path):
            filesystem.create_dir(posixpath.dirname(file_path))
        size, digest = 0, hashlib.sha256()
        try:
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                for chunk in chunks:
                    size += stream.write(chunk)
                    digest.update(chunk)
            filesystem.move(staging_path, target_path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(staging_path)
            raise
        return size, digest.hexdigest()

    def _write_files(self, batches: Batches) -> Iterator[dict]:
        written_files = (
            (file, *self.publish(file["file_path"], map(itemgetter(1), file_chunks)))
            for file, file_chunks in groupby(_iter_file_chunks(batches), itemgetter(0))
        )
        for file_batch in batched(written_files, _FILE_BATCH_SIZE):
            files, sizes, digests = zip(*file_batch, strict=True)
            key_values = {name: [file[name] for file in files] for name in files[0]}
            yield {**key_values, "file_bytes": sizes, "file_sha256": digests}

    def _list_files(self, batches: Batches) -> Iterator[dict]:
        filesystem, root = _opened(self.address)
        for row in _iter_rows(batches):
            selector = fs.FileSelector(f"{root}/{row['subfolder']}", recursive=True)
            paths = (
                info.path for info in filesystem.get_file_info(selector) if info.is_file
            )
            yield {"file_path": [path.removeprefix(f"{root}/") for path in paths]}

    def _rename_files(self, batches: Batches, old: str, new: str) -> Iterator[dict]:
        filesystem, root = _opened(self.address)
        for row in _iter_rows(batches):
            source_path = f"{root}/{row['file_path']}"
            new_path = row["file_path"].removesuffix(old) + new
            if filesystem.get_file_info(source_path).size:
                filesystem.move(source_path, f"{root}/{new_path}")
                yield {"file_path": [new_path]}

    def _take_back(self, batches: Batches, mark: str) -> Iterator[dict]:
        filesystem, root = _opened(self.address)
        for listing in self._list_files(batches):
            placeholders = [
                path
                for path in listing["file_path"]
                if mark in posixpath.basename(path)
            ]
            for path in placeholders:
                filesystem.delete_file(f"{root}/{path}")
            yield {"file_path": placeholders}

    def _read_records(self, batches: Batches, fields: pa.Schema) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _FILE_BATCH_SIZE):
                files = batch.slice(start, _FILE_BATCH_SIZE)
                for file_indices, line_numbers, records in self._parse(
                    files["file_path"].to_pylist(), fields
                ):
                    yield {
                        **dict(
                            zip(
                                files.schema.names,
                                files.take(file_indices).columns,
                                strict=True,
                            )
                        ),
                        "line_number": line_numbers,
                        **dict(zip(fields.names, records.columns, strict=True)),
                    }

    def _parse(self, paths: list[str], fields: pa.Schema) -> Iterator[ParsedBatch]:
        """Parse CSV files, concatenating small ones that match `_PLAIN_LINES` into one input."""
        filesystem, root = _opened(self.address)
        header = f"{','.join(fields.names)}\n".encode()
        small_files = []
        for file_index, path in enumerate(paths):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                content = file.read() if file.size() <= _SMALL_FILE_BYTES else b""
                if content.startswith(header) and _PLAIN_LINES.fullmatch(content):
                    body = content.removeprefix(header)
                    small_files.append(
                        (file_index, b"".join(body.split(b'"')[::2]).count(b"\n"), body)
                    )
                    continue
                file.seek(0)
                reader, offset = _open_csv(file, fields), 0
                if reader.schema.names != fields.names:
                    raise ValueError(f"{path} has the header {reader.schema.names}")
                for batch in reader:
                    yield np.full(len(batch), file_index), offset + 1 + np.arange(
                        len(batch)
                    ), batch
                    offset += len(batch)
        if not small_files:
            return
        small_file_indices, record_counts, bodies = zip(*small_files, strict=True)
        file_indices = np.repeat(small_file_indices, record_counts)
        offset = 0
        line_numbers = np.concatenate(
            [np.arange(1, count + 1) for count in record_counts]
        )
        for batch in _open_csv(pa.BufferReader(b"".join([header, *bodies])), fields):
            yield file_indices[offset : offset + len(batch)], line_numbers[
                offset : offset + len(batch)
            ], batch
            offset += len(batch)

    def _check_files(self, batches: Batches) -> Iterator[dict]:
        filesystem, root = _opened(self.address)
        for row in _iter_rows(batches):
            try:
                with filesystem.open_input_file(f"{root}/{row['file_path']}") as file:
                    checksum_matches = (
                        hashlib.file_digest(file, "sha256").hexdigest()
                        == row["file_sha256"]
                    )
                defect = None if checksum_matches else "changed"
            except FileNotFoundError:
                defect = "missing"
            yield {name: [value] for name, value in {**row, "defect": defect}.items()}


@lru_cache(maxsize=8)
def _opened(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Cached so each worker connects only once."""
    scheme, _, location = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def _map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[dict]],
    passthrough_cols: Sequence[str],
    added_schema: Schema,
) -> DataFrame:
    """Stream each partition through `func`, which yields the passthrough and added columns."""
    schema = StructType.fromDDL(
        to_ddl(
            {
                **{name: dict(df.dtypes)[name] for name in passthrough_cols},
                **added_schema,
            }
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_batches, schema)


def _num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, to be passed explicitly so that AQE does not coalesce.

    Small files are expensive to process even though they add few bytes to a partition.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[dict, bytes]]:
    """For each file in each batch, yield its key and path along with its concatenated lines."""
    for batch in filter(len, batches):
        boundaries = [0, *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()]
        files = batch.drop_columns("line").take(boundaries[:-1]).to_pylist()
        lines = batch["line"].to_numpy(zero_copy_only=False)
        for file, (start, end) in zip(files, pairwise(boundaries), strict=True):
            yield file, b"".join(lines[start:end])


def _open_csv(file: pa.NativeFile, fields: pa.Schema) -> csv.CSVStreamingReader:
    read_options = csv.ReadOptions(
        use_threads=False, block_size=min(file.size() + 1, _READ_BYTES)
    )
    null_options = {"null_values": [""], "strings_can_be_null": True}
    convert_options = csv.ConvertOptions(
        column_types=fields, quoted_strings_can_be_null=False, **null_options
    )
    return csv.open_csv(
        file, read_options, csv.ParseOptions(newlines_in_values=True), convert_options
    )
