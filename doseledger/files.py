"""Filesystem-agnostic helpers for directory listings, marker files and byte streams."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # Looking up the fully qualified class name takes one JVM call instead of five.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI so other libraries resolve the same location as Spark."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, skipping those hidden from Spark. Empty if `folder` is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table so tasks can open it."""
    fs, hadoop_path = _resolve(spark, path or ".")
    return fs.resolvePath(hadoop_path).toString()


def arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a `resolve_path` result to an Arrow filesystem and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(//[^/]*)?(/.*)", path
    ).groups("//")
    fs, root = FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}/")
    return fs, root.rstrip("/") + uri_path


def list_visible_files(path: str, recursive: bool = False) -> dict[str, int]:
    """Return sizes by path for a single file, or for the files Spark would read in a directory.

    `path` must come from `resolve_path`.
    """
    fs, fs_path = arrow_path(path)
    path_info = fs.get_file_info(fs_path)
    if path_info.is_file:
        return {path: path_info.size}
    entries = fs.get_file_info(FileSelector(fs_path, recursive=recursive))
    sizes = {
        entry.path.removeprefix(fs_path): entry.size
        for entry in entries
        if entry.is_file
    }
    return {
        path + name: sizes[name]
        for name in sorted(sizes)
        if not re.search("/[_.]", name)
    }


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size of each non-hidden file that matches a glob or is in a matching directory."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(pattern)
    sizes = {}
    for match in matches:
        path = fs.resolvePath(match.getPath()).toString()
        sizes |= (
            list_visible_files(path) if match.isDirectory() else {path: match.getLen()}
        )
    return {
        path: sizes[path]
        for path in sorted(sizes)
        if not re.search("/[_.][^/]*$", path)
    }


def is_compressed(path: str) -> bool:
    """Return whether the extension indicates a compressed, and therefore non-seekable, file."""
    return path.endswith((".gz", ".bz2", ".zst"))


def open_at(path: str, offset: int = 0) -> pa.NativeFile:
    """Open a file at an offset into its decompressed content. Safe to call on executors.

    `path` must come from `resolve_path`.
    """
    fs, fs_path = arrow_path(path)
    if is_compressed(path):
        stream = fs.open_input_stream(fs_path)
        stream.read(offset)
    else:
        stream = fs.open_input_file(fs_path)
        stream.seek(min(offset, stream.size()))
    return stream


def copy_to_stream(
    spark: SparkSession, path: str, target: JavaObject, offset: int = 0
) -> None:
    """Copy a file from byte `offset` to an open stream without loading it into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(offset)
        stream.transferTo(target)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield a stream to a temporary file that atomically replaces `path` on success."""
    fs, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        yield stream
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, _resolve(spark, path)[1], rename_options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small new file so readers never see a partial write."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, f"{folder}/{name}")


class RunFolder:
    """A uniquely named directory under `parent` that the owning run can safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/doseledger-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
