"""Write multi-member gzip files from tasks, and read members back by byte range.

A folder is a path or URI that pyarrow can open and all executors can access. Each file is written
under a temporary name and renamed to its content hash once complete, so a retried task can neither
publish a partial file nor change one that another attempt has reported.
"""

import gzip
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from os.path import abspath
from typing import TypeVar
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem

Label = TypeVar("Label")

COMPRESSION_LEVEL = 4
MAX_OPEN_FILES = 16


def write_members(
    folder: str, suffix: str, members: Iterable[tuple[Label, bytes]], max_bytes: float
) -> Iterator[tuple[Label, str, int, int]]:
    """Write members to files of about ``max_bytes``, yielding (label, file, offset, length)."""
    fs, root = _resolve_filesystem(folder)
    members = iter(members)
    for first in members:
        fs.create_dir(root)
        temp_path, digest, entries, size = (
            f"{root}/.{uuid4().hex}.open",
            sha256(),
            [],
            0,
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for label, content in chain([first], members):
                member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
                stream.write(member)
                digest.update(member)
                entries.append((label, size, len(member)))
                size += len(member)
                if size >= max_bytes:
                    break
        name = digest.hexdigest()[:24] + suffix
        fs.move(temp_path, f"{root}/{name}")
        yield from ((label, name, offset, length) for label, offset, length in entries)


class MemberReader:
    """Reads gzip members from files in a folder, caching the most recently opened file handles."""

    def __init__(self, folder: str):
        self._files, self._root = _resolve_filesystem(folder)
        self._open = {}

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read and decompress one member, or the whole file if no byte range is given."""
        if name not in self._open:
            if len(self._open) == MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._files.open_input_file(f"{self._root}/{name}")
        file = self._open[name]
        return gzip.decompress(
            file.read_at(file.size() if length is None else length, offset)
        )

    def close(self) -> None:
        """Close all cached file handles."""
        while self._open:
            self._open.popitem()[1].close()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and root path. Hadoop URIs are unescaped and use ``s3a://`` for S3."""
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), abspath(folder.removeprefix("file:"))
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
