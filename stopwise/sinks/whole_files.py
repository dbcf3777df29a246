"""Direct file I/O from executor tasks, for formats that Spark has no writer for."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from urllib.parse import quote

from pyarrow import ArrowException, NativeFile
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SharedFolder:
    """A directory on a shared mount, HDFS, S3 or GCS that executors access through PyArrow."""

    def __init__(self, uri: str):
        escaped_uri = quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
        self._files, self._path = FileSystem.from_uri(escaped_uri)

    @classmethod
    def reaches(cls, uri: str) -> bool:
        """Return whether `uri` is a directory that PyArrow can access."""
        try:
            folder = cls(uri)
            return folder._files.get_file_info(folder._path).type == FileType.Directory
        except (ArrowException, OSError):
            return False

    def entries(self, subdir: str) -> Iterator[tuple[str, int | None, int | None]]:
        """List `subdir` (e.g. "/a/b") as (name, size, mtime in ms). Directories have only a name."""
        for entry in self._files.get_file_info(FileSelector(f"{self._path}{subdir}")):
            if entry.is_file:
                yield entry.base_name, entry.size, entry.mtime_ns // 1_000_000
            elif entry.type == FileType.Directory:
                yield entry.base_name, None, None

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        """Write to a hidden temp file, then rename it, so a failed attempt leaves no partial output."""
        temp_path = f"{self._path}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, f"{self._path}/{name}")

    def open(self, name: str) -> BufferedReader:
        """Open a file of any size for random access, with a 1 MiB read buffer."""
        return BufferedReader(
            self._files.open_input_file(f"{self._path}/{name}"), 1 << 20
        )

    def read(self, name: str) -> bytes:
        with self._files.open_input_file(f"{self._path}/{name}") as stream:
            return stream.read()
