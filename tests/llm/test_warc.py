"""Tests for WARC archives: round trips, file format compatibility and index block pruning."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from paywarden.llm import warc
from paywarden.llm.capture_index import find_candidate_blocks, url_key
from paywarden.llm.warc_records import decode_record, encode_record
from paywarden.session import overridden
from paywarden.sources.folders import Folder
from tests.builders import list_data_files, make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_urls_df(spark, *urls: str | None):
    return make_df(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_pages_round_trip_through_index(spark, tmp_path, settings):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    # The payload and URL that mimic WARC record syntax are synthetic test data.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        small_html,
        small_html,
        *[large_html] * 60,
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: é",
        "https://b.example/",
        "?\u2028",
    ]
    rows = [(n, urls[n % 5], html) for n, html in enumerate(htmls)]
    rows += [rows[-1], rows[-2], (None, "no id", large_html)]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload", "refers_to", "key", "place"
    )
    path = str(tmp_path / "an archive")
    last_page_id = len(htmls) - 1
    with overridden(spark, settings):
        warc.write_archive(pages_df, path, file_bytes=2000, block_lines=4)
        actual = collect_rows(warc.read_pages(warc.find_captures(pages_df, path), path))
    expected = []
    for page_id, url, html in rows:
        type_and_ref = (
            ("revisit", last_page_id)
            if html == large_html and page_id != last_page_id
            else ("response", None)
        )
        payload = (html or "").encode()
        expected.append(
            (page_id, url, *type_and_ref, hashlib.sha1(payload).hexdigest(), payload)
        )
    assert_same_rows(actual, expected)


def test_writes_standard_warc_with_deduplicated_payloads(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(n, f"http://a.example/{n}", "p" * 1000) for n in range(3)],
        PAGES_SCHEMA,
    )
    warc.write_archive(
        pages_df, str(tmp_path), captured_at=datetime(2025, 12, 1, tzinfo=UTC)
    )
    data = b"".join(
        gzip.decompress(path.read_bytes())
        for path in list_data_files(tmp_path / "records")
    )
    assert data.count(b"p" * 1000) == 1
    records = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        data = rest[int(records[-1]["Content-Length"]) + 4 :]
        assert (
            header.startswith(b"WARC/1.1")
            and records[-1]["WARC-Date"] == "2025-12-01T00:00:00Z"
        )
    response, *revisits = sorted(records, key=lambda record: record["WARC-Type"])
    assert [record["WARC-Refers-To"] for record in revisits] == [
        response["WARC-Record-ID"]
    ] * 2


def test_lookup_prunes_index_blocks_by_key(spark, tmp_path):
    rows = [
        (n, f"https://s{n % 7}.example/{n}" if n % 3 else "hot", str(n))
        for n in range(600)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warc.write_archive(
            make_df(spark, rows, PAGES_SCHEMA), str(tmp_path), block_lines=10
        )
    index_dir = Folder(spark, str(tmp_path / "index"))
    urls_df = make_urls_df(
        spark,
        "HTTP://www.S2.example:80/100#top",
        "https://s2.example/100",
        "zz.zz",
        "a",
    )
    assert find_candidate_blocks(urls_df, index_dir).count() == 1
    result_df = warc.read_pages(
        warc.find_captures(urls_df, str(tmp_path)), str(tmp_path)
    )
    assert collect_rows(result_df, "page_id", "payload") == [(100, b"100")]
    assert (
        find_candidate_blocks(make_urls_df(spark, "hot"), index_dir)
        .select("file")
        .distinct()
        .count()
        > 1
    )
    assert warc.find_captures(make_urls_df(spark, "hot"), str(tmp_path)).count() == 200


def test_url_key_normalises_url_and_reverses_host(spark):
    expected = {
        "https://user@WWW.News.Example.com:443/A?b=1#c": "com,example,news)/a?b=1",
        "example.org:8080": "org,example:8080)/",
        "http://example.org./a b": "org,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected)
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_decoding_corrupt_record_raises():
    page = {
        "page_id": 1,
        "url": "u",
        "refers_to": None,
        "payload": b"body",
        "payload_bytes": 4,
    }
    record = encode_record(
        page | {"payload_digest": hashlib.sha1(b"body").hexdigest()}, "date"
    )
    for corrupt_record in (record.replace(b"body", b"bodi"), record[:-5]):
        with pytest.raises(ValueError):
            decode_record(corrupt_record, None)


def test_empty_archive_is_searchable_and_cannot_be_overwritten(spark, tmp_path):
    warc.write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    captures_df = warc.find_captures(make_urls_df(spark, "a"), str(tmp_path))
    assert warc.read_pages(captures_df, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
