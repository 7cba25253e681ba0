"""Access to individual files by URI, from the driver and from executors.

Tables use Spark's readers and writers. This module covers what those cannot: small JSON files,
directory listings, and byte ranges of binary genotype files. Tasks must be given ``qualified``
paths, because they have no SparkSession from which to resolve the default file system.
"""

import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

COPY_BYTES = 8 << 20

_HIDDEN = re.compile(r"/[_.]")


def qualified(path: str | os.PathLike) -> str:
    """Return ``path`` as a URI, using Spark's default file system if it has no scheme."""
    path = os.fspath(path)
    if re.match(r"[a-z][a-z0-9+]*:/", path):
        return path
    default_fs = (
        SparkSession.active()
        .sparkContext._jsc.hadoopConfiguration()
        .get("fs.defaultFS")
    )
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path}: give an absolute path or a URI")
    return default_fs.rstrip("/") + path


def mounted_path(path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it is in remote storage."""
    uri = qualified(path)
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and the path within it."""
    if local_path := mounted_path(path):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", qualified(path)))


def exists(path: str) -> bool:
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def size(path: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path).size or 0


def is_file(path: str) -> bool:
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path).is_file


def list_data_files(path: str) -> list[fs.FileInfo]:
    """List the file at ``path``, or all files under it that Spark does not hide, sorted by path."""
    filesystem, fs_path = locate(path)
    if (info := filesystem.get_file_info(fs_path)).is_file:
        return [info]
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, recursive=True, allow_not_found=True)
    )
    prefix_len = len(fs_path.rstrip("/"))
    data_files = (
        info
        for info in entries
        if info.is_file and not _HIDDEN.search(info.path, prefix_len)
    )
    return sorted(data_files, key=lambda info: info.path)


def require_empty_dir(path: str) -> str:
    """Return the qualified ``path``, raising if it has data files so that runs are never mixed."""
    if list_data_files(path):
        raise FileExistsError(f"{path} already holds files")
    return qualified(path)


def open_input(path: str) -> pa.NativeFile:
    """Open ``path`` for random-access reading."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def open_output(path: str) -> pa.NativeFile:
    """Open ``path`` for writing, creating parent directories on a local file system."""
    filesystem, fs_path = locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None)


def make_temp_path(path: str) -> str:
    """Return a unique hidden path in the same directory as ``path``."""
    return f"{posixpath.dirname(qualified(path))}/_draft-{uuid.uuid4().hex}"


def commit_file(temp_path: str, path: str) -> None:
    """Atomically move a completed temporary file to its final path.

    HDFS cannot rename onto an existing file, so there the old file is first moved to a hidden path.
    """
    filesystem, fs_path = locate(path)
    if filesystem.type_name == "hdfs" and exists(path):
        filesystem.move(fs_path, locate(make_temp_path(path))[1])
    filesystem.move(locate(temp_path)[1], fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream that writes ``path`` atomically. A failed write leaves the old file intact."""
    temp_path = make_temp_path(path)
    stream = open_output(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem, fs_path = locate(temp_path)
        filesystem.delete_file(fs_path)
        raise
    commit_file(temp_path, path)


@contextmanager
def staging_folder(beside: str) -> Iterator[str]:
    """Create a hidden staging directory for intermediate files and delete it on exit."""
    staging_dir = make_temp_path(beside)
    filesystem, fs_path = locate(staging_dir)
    filesystem.create_dir(fs_path)
    try:
        yield staging_dir
    finally:
        filesystem.delete_dir(fs_path)


def append_file(source: str, stream: Any) -> None:
    """Stream the bytes of ``source`` into an open file."""
    with open_input(source) as source_file:
        shutil.copyfileobj(source_file, stream, COPY_BYTES)


def write_text(path: str, text: str) -> None:
    with publishing(path) as stream:
        stream.write(text.encode())


def write_json(path: str, document: Any) -> None:
    write_text(path, json.dumps(document, indent=2, allow_nan=False) + "\n")


def read_json(path: str) -> Any:
    with open_input(path) as stream:
        return json.loads(stream.read())
