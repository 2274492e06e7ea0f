"""Small-file access through the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jpath,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, jpath = _resolve_hadoop_path(spark, path)
    return fs.isFile(jpath)


class Folder:
    """A folder on any file system that the cluster is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._path = _resolve_hadoop_path(spark, path)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the session."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def size_of(self, name: str) -> int:
        """Return the size of an entry in bytes, including any nested files."""
        return self._fs.getContentSummary(self._path.suffix(f"/{name}")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid4().hex}"
        stream = self._fs.create(self._path.suffix(f"/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, possibly into a subfolder. Raises if the target already exists."""
        source = self._path.suffix(f"/{name}")
        target = self._path.suffix(f"/{new_name}")
        self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(target.toString())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        temp_path = self._path.suffix(f"/parkpulse-work-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)
