"""Tests for WARC archives. All pages and URLs are synthetic."""

import gzip
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from parkpulse.definitions import load_definition
from parkpulse.llm.capture_index import IndexReader, read_shards, url_key
from parkpulse.llm.member_files import MemberReader, write_members
from parkpulse.llm.queries import archived_pages, read_table
from parkpulse.llm.warc import read_site, read_urls, write_archive
from tests.llm.corpus import connect_duckdb, make_df, sorted_tuples, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Archive 2,000 pages across many files, shards and blocks. A third share the same URL."""
    hosts = ["example.org", "blog.example.org", "example.organic", "www.example.com"]
    urls = [
        f"http://{hosts[n % 4]}/{n}" if n % 3 else "http://hot.example/"
        for n in range(2000)
    ]
    rows = [(page_id, url, f"<p>{page_id}</p>") for page_id, url in enumerate(urls)]
    archive_dir = tmp_path_factory.mktemp("archive") / "first crawl"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages_df = make_df(spark, rows, PAGES_SCHEMA)
        write_archive(
            pages_df, str(archive_dir), NOON, file_bytes=50_000, block_lines=8
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive_dir, rows


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://someone@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org/ü b\r\n", "org,example)/%c3%bc%20b%0d%0a"),
        ("http://[broken", "[broken)/"),
        ("no url", "no%20url"),
        (None, "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    delimiter_html = "a\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = random_text(1, 500_000)
    duplicate_html = random_text(2, 400)
    rows = [
        (1, "http://a.example/", large_html),
        (9, "http://b.example/\r\nWARC-Type: revisit", large_html),
        (None, None, large_html),
        (2, "http://a.example/", small_html),
        (3, "", small_html),
        (4, None, None),
        (5, "http://a.example/#part", delimiter_html),
        (6, "http://c.example/", long_html),
        (7, "http://d.example/", duplicate_html),
        (7, "http://d.example/", duplicate_html),
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path), NOON)
    actual = read_urls(pages_df, str(tmp_path)).drop("url").collect()
    assert sorted_tuples(
        (*row[:3], bytes(row.payload).decode()) for row in actual
    ) == sorted_tuples(
        (
            page_id,
            *(("revisit", 9) if page_id in (1, None) else ("response", None)),
            html or "",
        )
        for page_id, _, html in rows
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("records/*.gz")
    )
    assert warc_bytes.count(large_html.encode()) == 1


def test_files_contain_well_formed_warc_records(archive):
    archive_dir, rows = archive
    record_ids = set()
    for path in archive_dir.glob("records/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                header_lines = iter(stream.readline, b"\r\n")
                headers = dict(
                    line.decode().rstrip().split(": ", 1) for line in header_lines
                )
                assert (version, headers["WARC-Date"]) == (
                    b"WARC/1.1\r\n",
                    "2024-05-01T12:00:00Z",
                )
                assert stream.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
                record_ids.add(headers["WARC-Record-ID"])
    assert len(record_ids) == len(rows)


def test_index_lookup_reads_at_most_two_blocks(spark, archive, monkeypatch):
    archive_dir, _ = archive
    shards = read_shards(spark, f"{archive_dir}/index")
    files_read = []
    original_read = MemberReader.read
    monkeypatch.setattr(
        MemberReader,
        "read",
        lambda *args: files_read.append(args[1]) or original_read(*args),
    )
    (line,) = IndexReader(f"{archive_dir}/index", shards).find("org,example)/1000 ")
    assert len(shards) > 4 and line.split(" ")[2] == "response"
    assert 1 <= sum(name.endswith(".cdx.gz") for name in files_read) <= 2


def test_url_and_site_lookups_return_matching_captures(spark, archive):
    archive_dir, rows = archive
    lookup_urls = [
        ("HTTPS://hot.example",),
        ("http://hot.example/",),
        ("http://unknown.example/",),
    ]
    url_captures = read_urls(
        spark.createDataFrame(lookup_urls, "url string"), str(archive_dir)
    ).collect()
    assert sorted(row.page_id for row in url_captures) == list(range(0, 2000, 3))
    site_captures = read_site(spark, str(archive_dir), "example.org").collect()
    expected = [page_id for page_id, url, _ in rows if "example.org/" in url]
    assert sorted(row.page_id for row in site_captures) == expected


def test_corrupted_payload_raises(spark, tmp_path):
    pages_df = make_df(spark, [(1, "http://a.example/", "first")], PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path), NOON)
    (path,) = tmp_path.glob("records/*.gz")
    # Deliberately corrupt the file by zeroing its last 12 bytes.
    path.write_bytes(path.read_bytes()[:-12] + bytes(12))
    with pytest.raises(PythonException):
        read_urls(pages_df, str(tmp_path)).collect()


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    members = [(1, b"a"), (2, b"b")]
    attempts = [
        list(write_members(str(tmp_path), ".gz", members, 999)) for _ in range(2)
    ]
    assert attempts[0] == attempts[1] and len(list(tmp_path.iterdir())) == 1


def test_empty_archive_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)
    pages_df = make_df(spark, [(1, "http://a.example/", "")], PAGES_SCHEMA)
    assert read_urls(pages_df, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), NOON)


def test_report_includes_digest_for_every_page(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    assert sorted(
        row[:3] for row in archived_pages(spark, sample_dir).collect()
    ) == sorted(
        (page.page_id, len(page.html.encode()), sha1(page.html.encode()).hexdigest())
        for page in pages
    )


def test_report_matches_sql_definition_when_most_pages_are_revisits(
    spark, tmp_path, large_data_plans
):
    payloads = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        random_text(1, 300),
        *[random_text(2, 300)] * 3,
    ]
    rows = [
        (n, f"http://site{n % 5}.example/{n % 70}", payloads[n % 8]) for n in range(400)
    ]
    rows += [
        rows[-1],
        rows[3],
        (None, None, payloads[3]),
        (None, None, random_text(3, 300)),
    ]
    pq.write_table(
        make_df(spark, rows, PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    expected = (
        connect_duckdb(tmp_path, "pages")
        .execute(load_definition("archived_pages"))
        .fetchall()
    )
    assert sum(row[3] == "revisit" for row in expected) == 249
    assert sorted_tuples(
        archived_pages(spark, str(tmp_path)).collect()
    ) == sorted_tuples(expected)
