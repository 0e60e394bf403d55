"""Single-file I/O on local disk, HDFS or an object store, for cases Spark's readers and writers do not cover.

Paths use Spark's format. Everything except ``qualify_path`` also works on executors.
"""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 8 * 1024 * 1024
FILES_PER_PAGE = 10_000

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify a path with Spark's default file system, so that it resolves the same way everywhere."""
    path = os.fspath(path).rstrip("/")
    if _URI.fullmatch(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    return default_fs.rstrip("/") + path


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = _URI.fullmatch(path)
    scheme, authority, uri_path = uri.groups("") if uri else ("file", "", path)
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    fs_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    if fs_uri not in _filesystem_cache:
        _filesystem_cache[fs_uri] = fs.FileSystem.from_uri(fs_uri)
    filesystem, base_path = _filesystem_cache[fs_uri]
    return filesystem, base_path.rstrip("/") + uri_path


def stat(path: str) -> fs.FileInfo:
    """Return the type, size and modification time of a path."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return stat(path).type != fs.FileType.NotFound


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's immediate files and subfolders. Return an empty list if it is missing."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def iter_files(folder: str) -> Iterator[fs.FileInfo]:
    """Iterate over the files directly in a folder. Local listings are paginated; Arrow lists remote folders in full."""
    filesystem, fs_path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(fs_path):
        pages = batched((entry.path for entry in os.scandir(fs_path)), FILES_PER_PAGE)
        return (
            entry
            for page in pages
            for entry in filesystem.get_file_info(page)
            if entry.is_file
        )
    return (entry for entry in list_entries(folder) if entry.is_file)


def make_folder(folder: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def open_file(path: str) -> NativeFile:
    """Open a file for random access."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    """Read a file's entire content."""
    with open_file(path) as file:
        return file.read()


def write_bytes(path: str, chunks: Iterable[bytes]) -> None:
    """Atomically create or replace a file, so that readers and retried tasks never see a partial write."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
    filesystem.move(temp_path, fs_path)


def copy(source: str, target: str) -> None:
    """Copy a file in chunks, within or across file systems, with the same atomicity as ``write_bytes``."""
    with open_file(source) as file:
        write_bytes(
            target, iter(partial(file.read, min(file.size(), COPY_BUFFER_BYTES)), b"")
        )


def move(source: str, target: str) -> None:
    """Move a file. The target's folder must already exist on the same file system."""
    filesystem, fs_path = _resolve_filesystem(source)
    filesystem.move(fs_path, _resolve_filesystem(target)[1])


def read_json(path: str) -> dict | None:
    """Read a JSON file, or return ``None`` if it does not exist."""
    return json.loads(read_bytes(path)) if exists(path) else None


def write_json(path: str, record: dict) -> None:
    """Create or replace a JSON file, skipping the write if the content is unchanged."""
    content = json.dumps(record, indent=2, ensure_ascii=False).encode()
    if not exists(path) or read_bytes(path) != content:
        write_bytes(path, [content])


class StagingFolder:
    """A uniquely named staging folder that its creator can safely delete."""

    def __init__(self, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Delete the folder and its contents."""
        filesystem, fs_path = _resolve_filesystem(self.path)
        filesystem.delete_dir(fs_path)
