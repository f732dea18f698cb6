"""Direct file listing, reading and writing from Python workers.

Spark's built-in readers ignore names starting with ``_`` or ``.``, skip empty files and fail on colons, so they would
miss input files. This module supports mounted directories, as well as S3, GCS, Azure and HDFS through PyArrow.
"""

import os
import posixpath
import re
import stat
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs


class Directory:
    """A directory shared by all nodes. File names are bytes, since names on a mount may not be valid UTF-8.

    Instantiate it where it is used, from a path that includes the scheme. A path without one is treated as a mount.
    """

    def __init__(self, path: str) -> None:
        uri = (
            re.sub(r"^s3[an]:", "s3:", path)
            if re.match(r"\w+:/", path)
            else f"file:{os.path.abspath(path)}"
        )
        self._is_mounted = uri.startswith("file:")
        self._filesystem, self._base = pyarrow.fs.FileSystem.from_uri(
            quote(uri, safe=":/@")
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return (
            self._filesystem.get_file_info(self._base).type
            == pyarrow.fs.FileType.Directory
        )

    def files(self) -> Iterator[tuple[bytes, int | None]]:
        """Yield the name and size of each file, non-recursively. The size is None if ``stat`` fails."""
        if not self._is_mounted:
            entries = self._filesystem.get_file_info(
                pyarrow.fs.FileSelector(self._base)
            )
            yield from (
                (entry.base_name.encode(), entry.size)
                for entry in entries
                if entry.is_file
            )
            return
        with os.scandir(self._base.encode()) as entries:
            for entry in entries:
                try:
                    file_stat = entry.stat()
                except OSError:
                    yield entry.name, None
                else:
                    if stat.S_ISREG(file_stat.st_mode):
                        yield entry.name, file_stat.st_size

    def read(self, name: bytes) -> bytes:
        """Read the contents of a file."""
        if self._is_mounted:
            return Path(self._base, os.fsdecode(name)).read_bytes()
        with self.open(name.decode()) as file:
            return file.read()

    def open(self, path: str) -> pa.NativeFile:
        """Open the file at a relative path for random-access reads."""
        return self._filesystem.open_input_file(posixpath.join(self._base, path))

    def create(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._filesystem.create_dir(posixpath.join(self._base, subdir))

    @contextmanager
    def writing(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is moved to the relative ``path`` on success, so retries are safe."""
        self.create(posixpath.dirname(path))
        temp_path = posixpath.join(
            self._base, posixpath.dirname(path), f".{uuid.uuid4().hex}"
        )
        with self._filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self._filesystem.move(temp_path, posixpath.join(self._base, path))

    def write(self, path: str, content: bytes) -> None:
        """Write ``content`` as a complete file at a relative path."""
        with self.writing(path) as stream:
            stream.write(content)
