"""A two-level index from URLs to the locations of their records in an archive.

Captures are sorted by a reversed-host key, so pages from the same site are adjacent. Each sorted
partition is written as one block-compressed file of ``<key> <JSON>`` lines, with a sparse directory
as its footer: the first key, last key and byte range of each block. A lookup binary-searches the
directory, then range-reads only the blocks that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import map_rows
from paywarden.llm.files import GzipMemberReader, new_file
from paywarden.sources.folders import Folder

_KEY_RANGE_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
# Skips the optional scheme and user info; captures host (1), port (2), and path and query (3).
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?([^#]*)"
_place = itemgetter("file", "offset", "length")


def url_key(url: Column | str) -> Column:
    """Normalize a URL to its index key: ``https://www.Example.com/a?b#c`` -> ``com,example)/a?b``.

    The scheme, user info, ``www.``, default ports, fragment and case are ignored. A null URL is
    treated as empty.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(host, r"^www\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/", ""),
    )


def _find_ranges_for_key(ranges: list[dict], key: str) -> list[dict]:
    """Return the key ranges that may contain ``key``. ``ranges`` must be in ascending order."""
    start = bisect_left(ranges, key, key=itemgetter("last_key"))
    return ranges[start : bisect_right(ranges, key, start, key=itemgetter("first_key"))]


def write_index(captures: DataFrame, folder: Folder, block_lines: int) -> None:
    """Index ``captures`` by ``url``. A frequent key may span multiple blocks and files."""
    blocks_uri = (folder / "blocks").create().qualified()

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        blocks = iter(lambda: list(islice(rows, block_lines)), [])
        if not (first_block := next(blocks, None)):
            return
        directory = []
        with new_file(blocks_uri, ".cdx.gz") as writer:
            for block in chain([first_block], blocks):
                key_range = {"first_key": block[0]["key"], "last_key": block[-1]["key"]}
                lines = "".join(f"{row['key']} {row['entry']}\n" for row in block)
                directory.append(key_range | writer.append(lines.encode()))
            directory_location = writer.append(json.dumps(directory).encode())
        yield key_range | {"first_key": first_block[0]["key"]} | directory_location

    entries = captures.select(
        url_key("url").alias("key"), F.to_json(F.struct("*")).alias("entry")
    )
    sorted_df = entries.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    map_rows(sorted_df, write_partition, _KEY_RANGE_SCHEMA).write.parquet(
        (folder / "directories").path
    )


def find_candidate_blocks(urls: DataFrame, folder: Folder) -> DataFrame:
    """Return each distinct URL ``key`` with the byte range of every block that may contain it."""
    spark = urls.sparkSession
    blocks_uri = (folder / "blocks").qualified()
    # Small enough to collect: one row per task that wrote the index.
    table = (
        spark.read.schema(_KEY_RANGE_SCHEMA)
        .parquet((folder / "directories").path)
        .toArrow()
    )
    directories = sorted(table.to_pylist(), key=itemgetter("first_key", "last_key"))

    def search_directories(rows: Iterator[dict]) -> Iterator[dict]:
        cached_directory, blocks = None, []
        with GzipMemberReader(blocks_uri) as reader:
            for row in rows:
                for directory in _find_ranges_for_key(directories, row["key"]):
                    if directory is not cached_directory:
                        cached_directory, blocks = directory, json.loads(
                            reader.read(*_place(directory))
                        )
                    yield from (
                        row | block
                        for block in _find_ranges_for_key(blocks, row["key"])
                    )

    keys = urls.select(url_key("url").alias("key")).distinct().orderBy("key")
    return map_rows(
        keys, search_directories, "key string, file string, offset long, length long"
    )


def lookup_urls(urls: DataFrame, folder: Folder, schema: str) -> DataFrame:
    """Return each indexed row whose key matches any ``url`` once, parsed with ``schema``."""
    blocks_uri = (folder / "blocks").qualified()

    def read_matching_entries(rows: Iterator[dict]) -> Iterator[dict]:
        with GzipMemberReader(blocks_uri) as reader:
            for location, block_rows in groupby(rows, _place):
                keys = {row["key"] for row in block_rows}
                lines = (
                    line.partition(" ")
                    for line in reader.read(*location).decode().split("\n")
                )
                yield from ({"entry": entry} for key, _, entry in lines if key in keys)

    block_cols = "file", "offset"
    candidates = (
        find_candidate_blocks(urls, folder)
        .repartition(*block_cols)
        .sortWithinPartitions(*block_cols)
    )
    entries = map_rows(candidates, read_matching_entries, "entry string")
    return entries.select(F.inline(F.array(F.from_json("entry", schema))))
