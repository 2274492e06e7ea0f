"""A two-level index of captures by URL, modelled on the ZipNum indexes used by web archives.

Index lines start with a URL key and are sorted and gzipped in blocks. A sparse directory stores the
first line and byte range of each block. A lookup binary-searches the directory, reads a block by
its byte range, and binary-searches that block. Each range partition is written as a shard with its
own directory, so a task reads only the directories it needs::

    <folder>/*.cdx.gz    the blocks of a shard
    <folder>/*.idx.gz    the block directory of a shard
    <folder>/shards      Parquet manifest: the first line and directory file of each shard
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache, partial
from itertools import islice
from math import inf
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from parkpulse.llm.batches import rows_to_batches, iter_rows
from parkpulse.llm.member_files import MemberReader, write_members

BLOCK_LINES = 256
DEFAULT_PORTS = {"http": "80", "https": "443"}
URL_PARTS_RE = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)

# Lines are printable ASCII, so appending this gives an exclusive upper bound for a prefix scan.
MAX_KEY_SENTINEL = "\x7f"

SHARD_SCHEMA = pa.schema([("first_line", pa.string()), ("directory", pa.string())])
SEARCH_SCHEMA = pa.schema([("shard", pa.int32()), ("prefix", pa.string())])
LINE_SCHEMA = pa.schema([("line", pa.string())])


def to_printable_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters; a missing URL is ``about:blank``."""
    return quote(url or "about:blank", safe=punctuation)


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts pages by site, such as ``org,example,blog)/a?x=1&y=2``.

    The key ignores case, scheme, user info, a leading ``www``, a default port, query parameter
    order and the fragment. Input that is not a URL with a host is only encoded and lower-cased.
    """
    uri = to_printable_uri(url).lower()
    parts = URL_PARTS_RE.fullmatch(uri)
    if not parts:
        return uri
    scheme, host, port, path, query = parts.groups()
    key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port and port != DEFAULT_PORTS.get(scheme):
        key += f":{port}"
    key += f"){path or '/'}"
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def write_index(
    lines_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index the ``line`` column. The index is complete once its shard manifest is written."""
    (
        lines_df.repartitionByRange("line")
        .sortWithinPartitions("line")
        .mapInArrow(
            partial(_write_shard, folder, block_lines), from_arrow_schema(SHARD_SCHEMA)
        )
        .write.parquet(f"{folder}/shards")
    )


def read_shards(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return sorted ``(first_line, directory)`` pairs, one per task that wrote a shard."""
    manifest_df = spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(
        f"{folder}/shards"
    )
    return sorted(map(tuple, manifest_df.collect()))


def search_index(
    prefixes_df: DataFrame, folder: str, shards: list[tuple[str, str]]
) -> DataFrame:
    """Return every ``line`` matching each distinct ``prefix``, searching shards in parallel."""
    first_lines = [first_line for first_line, _ in shards]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = (
            (shard, prefix)
            for (prefix,) in iter_rows(batches)
            for shard in _find_runs_for_prefix(prefix, first_lines)
        )
        return rows_to_batches(lookups, SEARCH_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(IndexReader(folder, shards)) as reader:
            matches = (
                (line,) for row in iter_rows(batches) for line in reader.find_in(*row)
            )
            yield from rows_to_batches(matches, LINE_SCHEMA)

    return (
        prefixes_df.select("prefix")
        .distinct()
        .mapInArrow(route_to_shards, from_arrow_schema(SEARCH_SCHEMA))
        .repartition("shard")
        .sortWithinPartitions("shard", "prefix")
        .mapInArrow(search_shards, from_arrow_schema(LINE_SCHEMA))
    )


class IndexReader:
    """Searches an index from within a task, with LRU caches for directories and blocks."""

    def __init__(self, folder: str, shards: list[tuple[str, str]]):
        self._members = MemberReader(folder)
        self._shards = shards
        self._first_lines = [first_line for first_line, _ in shards]
        self._directory = lru_cache(16)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def find(self, prefix: str) -> Iterator[str]:
        """Yield the lines that start with ``prefix``, in sorted order."""
        for shard in _find_runs_for_prefix(prefix, self._first_lines):
            yield from self.find_in(shard, prefix)

    def find_in(self, shard: int, prefix: str) -> Iterator[str]:
        """Yield the lines in one shard that start with ``prefix``."""
        first_lines, locations = self._directory(shard)
        for block_idx in _find_runs_for_prefix(prefix, first_lines):
            lines = self._block(locations[block_idx])
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + MAX_KEY_SENTINEL
                )
            ]

    def close(self) -> None:
        """Close any open files."""
        self._members.close()

    def _read_directory(self, shard: int) -> tuple[Sequence[str], Sequence[str]]:
        entries = self._members.read(self._shards[shard][1]).decode().splitlines()
        return tuple(zip(*(entry.split("\t") for entry in entries)))

    def _read_block(self, location: str) -> list[str]:
        name, offset, length = location.split(" ")
        return self._members.read(name, int(offset), int(length)).decode().splitlines()


def _find_runs_for_prefix(prefix: str, first_lines: Sequence[str]) -> range:
    """Return the indices of the consecutive sorted runs that may contain ``prefix``."""
    start = max(bisect_left(first_lines, prefix) - 1, 0)
    return range(start, bisect_left(first_lines, prefix + MAX_KEY_SENTINEL))


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for (line,) in iter_rows(batches))
    blocks = iter(lambda: list(islice(lines, block_lines)), [])
    members = ((block[0], "\n".join([*block, ""]).encode()) for block in blocks)
    entries = list(write_members(folder, ".cdx.gz", members, inf))
    if entries:
        directory = "".join(
            "{}\t{} {} {}\n".format(*entry) for entry in entries
        ).encode()
        shard_entries = write_members(
            folder, ".idx.gz", [(entries[0][0], directory)], inf
        )
        yield from rows_to_batches((entry[:2] for entry in shard_entries), SHARD_SCHEMA)
