"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes to a unique file name and returns that name as a row. A file is only valid
once Spark has committed its row, so failed or retried attempts cannot expose partial output.
"""

import os
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def attempt_file_name(part_number: int, suffix: str) -> str:
    return f"part-{part_number:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def create(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1024**2)


def open_random_access(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if not 0 <= offset <= offset + size <= file.size():
        raise ValueError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
