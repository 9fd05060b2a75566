"""Spark writer and reader for dictionary-compressed WARC archives."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.llm.tasks import (
    Columns,
    batch_rows,
    map_partitions,
    iter_rows,
    settle,
)
from dispense_recon.llm.warc_format import (
    PADDING_MAGIC,
    SKIPPABLE_HEADER,
    build_archives,
    encode_record,
    read_archive,
)
from dispense_recon.operators.bloom import BloomFilter
from dispense_recon.operators.joins import lookup_join
from dispense_recon.sources.named_files import FileTree

EXTENSION = ".warc.zst"
# The WARC 1.1 profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URI = "about:invalid"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string,"
    " payload_digest string, refers_to_record string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to archives in a new directory.

    The payload is the full HTML in UTF-8, or empty for null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a `response`
    and the rest as `revisit` records. All other pages are responses. Records are timestamped with
    `captured_at`, which defaults to the current time.

    Duplicate rows produce identical records. A page with a null id is never the target of a
    revisit. Spaces and control characters in URLs are percent-encoded. Other columns are ignored,
    and empty input produces a directory with no archives.

    Archives go through Spark's built-in writer, so failed or retried tasks leave no stray files.
    The executors then change the file extensions, on any file system that `FileTree` supports.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (
        records.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    archive_partition = partial(_archive_pages, date=date, archive_bytes=archive_bytes)
    files = map_partitions(
        _with_originals(records, originals), archive_partition, "file binary"
    )
    writer = files.select(F.col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    FileTree.at(pages.sparkSession, output_dir).change_extension(
        pages.sparkSession, ".txt", EXTENSION
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc.zst` archives in a directory, returning one row per record.

    The columns are `archive`, `record_id`, `record_type`, `page_id`, `url`, the declared
    `payload_digest`, and either `payload` or, for a revisit, `refers_to_record`. Missing fields are
    null. Each compressed archive is loaded into memory, but its records are streamed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(input_dir)
    )
    return map_partitions(
        files.select("path", "content"), _read_archives, _RECORD_SCHEMA
    )


def _with_originals(records: DataFrame, originals: DataFrame) -> DataFrame:
    """Add the `original` page for each duplicate payload.

    A Bloom filter lets nearly all other records bypass the join, so they are not shuffled.
    """
    originals = settle(originals, "originals")
    bloom_filter = BloomFilter(originals, "digest", originals.count())
    joined = lookup_join(bloom_filter.passing(records), originals, ["digest"], "left")
    return joined.unionByName(bloom_filter.failing(records), allowMissingColumns=True)


def _archive_pages(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[Columns]:
    """Encode pages as archives, yielding one row per archive.

    Spark's text writer appends a newline to each row, so a trailing skippable frame absorbs it.
    """
    records = (_encode_page_record(page, date) for page in iter_rows(batches))
    for archive in build_archives(records, archive_bytes):
        yield {"file": [archive + SKIPPABLE_HEADER.pack(PADDING_MAGIC, 1)]}


def _encode_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return encode_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_header)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    if page["url"] is None:
        return _PLACEHOLDER_URI
    return _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"])


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    records = (
        _record_to_row(path.as_py(), headers, block)
        for batch in batches
        for path, content in zip(batch["path"], batch["content"], strict=True)
        for headers, block in read_archive(content.as_py())
    )
    return batch_rows(records, "payload")


def _record_to_row(archive_path: str, headers: dict[str, str], block: bytes) -> dict:
    record_type, page_id, url = map(
        headers.get, ("warc-type", "page-id", "warc-target-uri")
    )
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return {
        "archive": archive_path,
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == _PLACEHOLDER_URI else url,
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": None if record_type == "revisit" else block,
    }
