"""Small-file I/O and folder listings on any file system that Spark can access.

PySpark has no public API for these, so this is the only module that calls the Hadoop FileSystem
API directly.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches the output of Spark's writers: data files, partition folders and hidden marker files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|[^=]+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class StoredFile(NamedTuple):
    """A file's qualified path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    """Join path components onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if there is no such folder."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> Iterator[StoredFile]:
    """List files recursively, including the empty and hidden ones that Spark's readers skip."""
    fs, hadoop_path = _locate(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if status.isDirectory():
            yield from list_files(spark, entry_path)
        else:
            yield StoredFile(entry_path, status.getLen(), status.getModificationTime())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has been written by another job")


def require_safe_to_overwrite(
    spark: SparkSession, path: str, also: tuple[str, ...] = ()
) -> None:
    """Raise if the path contains anything other than Spark output or the names in `also`.

    Spark's overwrite mode deletes everything at the target, so this guards against a mistyped path.
    """
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if name not in also and not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names or is_file(spark, path):
        raise FileExistsError(
            f"Not replacing {path}: it is not the output of an earlier run"
        )


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output path is or contains the input, which an overwrite would delete."""
    source, target = (
        join(qualify_path(spark, path), "") for path in (input_path, output_path)
    )
    if source.startswith(target):
        raise ValueError(f"A job can't replace its own input {input_path}")


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)
