"""Write web pages to indexed WARC 1.1 archives and read captures back by URL.

Each record is a separate gzip member, so it can be fetched with a single range read::

    <archive>/records/*.warc.gz
    <archive>/index/    lines of URL key, payload digest, record type, file, offset and length

See :mod:`parkpulse.llm.capture_index` for the index. Only files referenced by the index are part
of the archive; failed tasks may leave orphan files behind.
"""

from base64 import b32encode
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    sha2,
    split,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parkpulse.llm.batches import rows_to_batches, iter_rows, values_of
from parkpulse.llm.capture_index import (
    BLOCK_LINES,
    LINE_SCHEMA,
    IndexReader,
    to_printable_uri,
    read_shards,
    search_index,
    url_key,
    write_index,
)
from parkpulse.llm.columns import coalesce_empty
from parkpulse.llm.member_files import MemberReader, write_members
from parkpulse.llm.workspace import workspace
from parkpulse.operators.frames import constant_rows, spread
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.files import Folder

TARGET_FILE_BYTES = 256 << 20
READ_BATCH_BYTES = 1 << 20
RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"

CAPTURE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = TARGET_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per row of ``pages_df`` (``page_id, url, html``) to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record, and the others become revisit records without a payload. Rows
    tied for the largest id, including duplicate rows, each become a response. Null ids sort lowest.

    Null html is written as an empty payload, and long payloads are never truncated. URLs are
    encoded with :func:`to_printable_uri`. Empty input produces a readable archive with no captures.
    """
    spark = pages_df.sparkSession
    archive_dir = Folder(spark, folder)
    if archive_dir.names():
        raise FileExistsError(f"{folder} is not empty, and an archive is never changed")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_records, f"{archive_dir.uri()}/records", date, file_bytes
    )
    with workspace(spark) as store:
        index_df = store(
            skew_aware_join(payloads_df, store(originals_df), ["content"], "left")
            .select("page_id", "url", "payload", "original")
            .mapInArrow(write_partition, from_arrow_schema(LINE_SCHEMA))
        )
        write_index(index_df, f"{archive_dir.uri()}/index", block_lines)


def read_urls(urls_df: DataFrame, folder: str) -> DataFrame:
    """Read every capture that matches a ``url`` by :func:`url_key`, ignoring duplicate requests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page) and
    ``payload``, which for a revisit is read from its response record. Raises on a payload digest
    mismatch. Unknown URLs return no rows, and a null URL matches pages archived without one.
    """

    @arrow_udf("string")
    def to_index_prefix(urls: pa.Array) -> pa.Array:
        return pa.array([f"{url_key(url)} " for url in values_of(urls)], pa.string())

    return _read_captures(
        urls_df.select(to_index_prefix("url").alias("prefix")), folder
    )


def read_site(spark: SparkSession, folder: str, host: str) -> DataFrame:
    """Read every capture of a host and its subdomains, in the same format as :func:`read_urls`."""
    host_key = url_key(f"http://{host}").removesuffix(")/")
    return _read_captures(
        constant_rows(spark, [{"prefix": host_key + delimiter} for delimiter in "),:"]),
        folder,
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (_build_record(date, *row) for row in iter_rows(batches))
    index_entries = write_members(folder, ".warc.gz", records, file_bytes)
    return rows_to_batches(
        (("{} {} {} {}".format(*entry),) for entry in index_entries), LINE_SCHEMA
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple[str, bytes]:
    """Build a WARC record and return its index line prefix and its bytes."""
    uri = to_printable_uri(url)
    digest = _payload_digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
    block = (
        http_template.format(len(payload)).encode()
        + BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        original_uri = to_printable_uri(original["url"])
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original_uri, digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
        }
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return (
        f"{url_key(uri)} {digest} {fields['WARC-Type']}",
        header + BLANK_LINE + block + BLANK_LINE,
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def _record_id(date: str, page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>"


def _read_captures(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Search the index and read the matches, assigning nearby records in a file to one task."""
    spark = prefixes_df.sparkSession
    folder = Folder(spark, folder).uri()
    shards = read_shards(spark, f"{folder}/index")
    fields = split("line", " ")
    file_name = fields[3]
    offset = fields[4].cast("long")
    matches_df = search_index(prefixes_df, f"{folder}/index", shards).withColumns(
        {
            "file": file_name,
            "offset": offset,
            "stretch": floor(offset / READ_BATCH_BYTES),
        }
    )
    return (
        spread(matches_df, "file", "stretch")
        .sortWithinPartitions("file", "offset")
        .select("line")
        .mapInArrow(
            partial(_read_records, folder, shards), from_arrow_schema(CAPTURE_SCHEMA)
        )
    )


def _read_records(
    folder: str, shards: list[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    member_reader = MemberReader(f"{folder}/records")
    index_reader = IndexReader(f"{folder}/index", shards)

    @lru_cache(16)
    def resolve_revisit(uri: str, digest: str) -> tuple:
        for line in index_reader.find(f"{url_key(uri)} {digest} {RESPONSE} "):
            return read_capture(line)
        raise ValueError(
            f"the archive lacks the response of {uri} that a revisit refers to"
        )

    def read_capture(line: str) -> tuple:
        file_name, offset, length = line.split(" ")[3:]
        header, _, body = member_reader.read(
            file_name, int(offset), int(length)
        ).partition(BLANK_LINE)
        fields = dict(
            field.split(": ", 1) for field in header.decode().split("\r\n")[1:]
        )
        record_type = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"]
        if record_type == REVISIT:
            refers_to, *_, payload = resolve_revisit(
                fields["WARC-Refers-To-Target-URI"], digest
            )
        else:
            http_response = body[: int(fields["Content-Length"])]
            refers_to = None
            payload = http_response.partition(BLANK_LINE)[2]
            if _payload_digest(payload) != digest:
                raise ValueError(
                    f"the record at {offset} of {file_name} doesn't match its digest"
                )
        page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
        return page_id, fields["WARC-Target-URI"], record_type, refers_to, payload

    with closing(member_reader), closing(index_reader):
        yield from rows_to_batches(
            (read_capture(line) for (line,) in iter_rows(batches)), CAPTURE_SCHEMA
        )
