"""File-level access to shared storage from the driver and from executor tasks.

Spark's file sources skip empty files and names that start with '_' or '.', and its sinks generate
their own file names. Files in a landing folder are identified by name, so they are listed, read
and written through Arrow's file systems, using the same URIs as Spark.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

STAGING_PREFIX = "_drafts-"
COPY_BUFFER_BYTES = 2**20
MAX_FILE_NAME_BYTES = 255

_URI_PATTERN = re.compile(r"(?s)([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*|)")
_FILE_NAME_PATTERN = r"(?!\.\.?$)[^/\x00]+"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return ``path`` as a fully qualified URI, using the cluster's default file system if it has no scheme."""
    path = os.fspath(path)
    if _URI_PATTERN.fullmatch(path):
        return path.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


class Storage:
    """File operations on fully qualified URIs. Connections are cached per file system, so use one instance per task."""

    def __init__(self) -> None:
        self._roots = {("file", ""): (arrow_fs.LocalFileSystem(), "")}

    def entries(self, folder: str) -> Iterator[arrow_fs.FileInfo]:
        """Yield the files and subfolders directly in ``folder``, or nothing if it does not exist.

        Local or mounted folders are streamed. Arrow's remote file systems return all entries at once.
        """
        fs, path = self._locate(folder)
        if fs.type_name != "local":
            yield from fs.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            )
            return
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            path
        ) as dir_entries:
            yield from (fs.get_file_info(entry.path) for entry in dir_entries)

    def read_json(self, uri: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        with suppress(FileNotFoundError), self.open(uri) as file:
            return json.loads(file.read())
        return None

    def exists(self, uri: str) -> bool:
        """Return whether a file or folder exists at ``uri``."""
        fs, path = self._locate(uri)
        return fs.get_file_info(path).type != arrow_fs.FileType.NotFound

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access binary reads."""
        fs, path = self._locate(uri)
        return fs.open_input_file(path)

    def write(self, uri: str) -> pa.NativeFile:
        """Open a new file for writing. The write is not atomic, so readers must not be using ``uri`` yet."""
        fs, path = self._locate(uri)
        fs.create_dir(path.rpartition("/")[0])
        return fs.open_output_stream(path, compression=None)

    def discard(self, folder: str) -> None:
        """Delete ``folder`` if it exists. Use only for uniquely named folders created by this run."""
        fs, path = self._locate(folder)
        with suppress(OSError):
            fs.delete_dir(path)

    @contextmanager
    def create(self, uri: str, drafts: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically via the staging folder ``drafts``. If ``uri`` exists at commit time, it is kept."""
        staging_uri = f"{drafts}/{uuid.uuid4().hex}"
        with self.write(staging_uri) as stream:
            yield stream
        self.publish(staging_uri, uri)

    def publish(self, staging_uri: str, uri: str) -> None:
        """Move a staged file to ``uri`` unless the destination exists. Also works on object stores."""
        if not self.exists(uri):
            fs, path = self._locate(uri)
            fs.create_dir(path.rpartition("/")[0])
            fs.move(self._locate(staging_uri)[1], path)

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging folder inside ``parent`` and delete it on exit."""
        staging_folder = f"{parent}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        fs, path = self._locate(staging_folder)
        fs.create_dir(path)
        try:
            yield staging_folder
        finally:
            self.discard(staging_folder)

    def _locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups(default="")
        if (scheme, authority) not in self._roots:
            root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            self._roots[scheme, authority] = arrow_fs.FileSystem.from_uri(root_uri)
        fs, root = self._roots[scheme, authority]
        return fs, root.rstrip("/") + path


def is_valid_file_name(name: Column) -> Column:
    """Return whether ``name`` is a valid file name: a single path component within the length limit."""
    return name.rlike(rf"\A{_FILE_NAME_PATTERN}\z") & (
        octet_length(name) <= MAX_FILE_NAME_BYTES
    )


def is_valid_file_name_str(name: str) -> bool:
    """Apply the `is_valid_file_name` check to a Python string, for use inside tasks."""
    return (
        bool(re.fullmatch(_FILE_NAME_PATTERN, name))
        and len(name.encode()) <= MAX_FILE_NAME_BYTES
    )


def child_uri(folder: str, name: str) -> str:
    """Return the URI of ``name`` directly inside ``folder``. Names come from input data, so they are validated."""
    if not is_valid_file_name_str(name):
        raise ValueError(f"not a file name: {name!r}")
    return f"{folder}/{name}"
