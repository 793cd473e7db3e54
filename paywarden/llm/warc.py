"""Read and write web archives: WARC files with one gzip member per record, plus a capture index.

An archive is a directory containing ``records/*.warc.gz`` and ``index/``. It must be on storage
that all executors share and that Arrow can open (a shared mount, HDFS, S3 or GCS).
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm import capture_index
from paywarden.llm.batches import map_rows
from paywarden.llm.files import GzipMemberReader, new_file
from paywarden.llm.warc_records import decode_record, encode_record
from paywarden.operators.frames import can_broadcast
from paywarden.operators.skew import build_skewed_key_condition, salted_left_join
from paywarden.session import get_shuffle_partitions
from paywarden.sources.folders import Folder
from paywarden.workspace import saved, saved_with, get_shared_folder

_LOCATION_TYPE = "struct<file:string,offset:long,length:long>"
_WRITTEN_RECORD_SCHEMA = f"page_id long, url string, payload_digest string, refers_to long, place {_LOCATION_TYPE}"
# A revisit also stores the location of the response record that holds its payload.
CAPTURE_SCHEMA = f"{_WRITTEN_RECORD_SCHEMA}, response_place {_LOCATION_TYPE}"
PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)
# Reads are grouped into file segments of this size, which are distributed across tasks.
_SEGMENT_BYTES = 2**16


def _with_revisit_references(
    pages: DataFrame, min_revisit_bytes: int, scratch: Folder
) -> DataFrame:
    """Return each page's payload, size and digest, with ``refers_to`` set for revisits."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        F.xxhash64(payload).alias("check"),
    )
    content_keys = ["payload_digest", "check"]
    duplicates = (
        pages.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*content_keys)
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    duplicates, row_count = saved_with(duplicates, F.count("*"), "repeated", scratch)
    if can_broadcast(pages.sparkSession, row_count):
        joined = pages.join(F.broadcast(duplicates), content_keys, "left")
    else:
        is_skewed_key = build_skewed_key_condition(pages, content_keys)
        joined = salted_left_join(
            pages, duplicates, content_keys, is_skewed_key, F.col("page_id")
        )
    return joined.withColumn("refers_to", F.nullif("response", "page_id")).drop(
        "check", "response"
    )


def _write_records(
    pages: DataFrame, folder: Folder, date: str, file_bytes: int
) -> DataFrame:
    records_dir = folder.create().qualified()

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_page in rows:
            with new_file(records_dir, ".warc.gz") as file:
                for page in chain([first_page], rows):
                    yield page | {"place": file.append(encode_record(page, date))}
                    if file.size >= file_bytes:
                        break

    return map_rows(pages, write_partition, _WRITTEN_RECORD_SCHEMA)


def _with_response_locations(records: DataFrame) -> DataFrame:
    join_keys = ["refers_to", "payload_digest"]
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL")
    locations = responses.groupBy(
        F.col("page_id").alias("refers_to"), "payload_digest"
    ).agg(F.min("place").alias("response_place"))
    is_skewed_key = build_skewed_key_condition(revisits, join_keys)
    resolved = salted_left_join(
        revisits, locations, join_keys, is_skewed_key, F.col("place")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    block_lines: int = 1000,
) -> None:
    """Write ``pages`` (page_id, url, html) to a new indexed archive, one record per row.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Duplicate rows each get a record, so rows that tie
    for the largest id are all responses. A null id sorts lowest, a null URL is indexed as an empty
    URL, and other columns are ignored. Empty input produces an empty archive.

    Args:
        captured_at: the timestamp of all records; defaults to the current time.
        file_bytes: the file size at which a task rolls over to a new file.
        block_lines: the number of captures per compressed index block.
    """
    archive = Folder(pages.sparkSession, path)
    if archive.names():
        raise FileExistsError(f"{path} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with get_shared_folder(pages.sparkSession).scratch("archive") as scratch:
        records = _with_revisit_references(pages, min_revisit_bytes, scratch)
        written_records = _write_records(records, archive / "records", date, file_bytes)
        captures = _with_response_locations(saved(written_records, "written", scratch))
        capture_index.write_index(captures, archive / "index", block_lines)


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return one :data:`CAPTURE_SCHEMA` row per record whose URL key matches an input ``url``."""
    return capture_index.lookup_urls(
        urls, Folder(urls.sparkSession, path) / "index", CAPTURE_SCHEMA
    )


def read_pages(captures: DataFrame, path: str) -> DataFrame:
    """Read only the records of the given captures, in file order, and verify their payloads.

    The result follows :data:`PAGE_SCHEMA`, with hex-encoded SHA-1 digests. A revisit is returned
    with the payload of the response it refers to.
    """
    spark = captures.sparkSession
    records_dir = (Folder(spark, path) / "records").qualified()

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with GzipMemberReader(records_dir) as record_reader, GzipMemberReader(
            records_dir
        ) as response_reader:
            for capture in rows:
                response = capture["response_place"] and response_reader.read(
                    **capture["response_place"]
                )
                yield capture | decode_record(
                    record_reader.read(**capture["place"]), response
                )

    segment_keys = F.col("place.file"), F.floor(F.col("place.offset") / _SEGMENT_BYTES)
    locations = captures.select("url", "place", "response_place")
    # Repartition explicitly, or Spark would size tasks by the capture rows rather than the records.
    repartitioned = locations.repartition(
        get_shuffle_partitions(spark), *segment_keys
    ).sortWithinPartitions("place")
    return map_rows(repartitioned, read_partition, PAGE_SCHEMA)
