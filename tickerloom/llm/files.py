"""Direct binary file I/O from Spark tasks, on any filesystem that Arrow supports (local, HDFS, S3, GCS).

Each task attempt writes to a unique path and returns that path as a row. Spark keeps only the
rows from committed attempts, so task retries never corrupt or duplicate a file.
"""

import posixpath
import uuid

import pyarrow as pa
import pyarrow.fs


def unique_path(folder: str, suffix: str) -> str:
    """Generate a unique path in `folder` to avoid collisions between task attempts."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(path: str) -> pa.NativeFile:
    """Open a new binary file for writing without compression."""
    filesystem, fs_path = _resolve(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)


def _resolve(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop formats local paths as `file:/...` without percent-encoding, so do not parse them as URIs.
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path)
