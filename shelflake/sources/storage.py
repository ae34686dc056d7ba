"""Access to individual files from Spark tasks, on local disk, HDFS or an object store."""

import io
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, TextIO
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 4 << 20
_BLANK_CHARS = "".join(map(chr, range(0x21)))
# Hadoop's suffix for a file that is still being written; Spark's readers also skip these files.
_IN_PROGRESS_SUFFIX = "._COPYING_"
_NON_DATA_FILE_PATTERN = re.compile(r".*\._COPYING_|\..*\.crc", re.DOTALL)


def _next_non_blank_line(reader: TextIO) -> str | None:
    return next(
        (line.removesuffix("\n") for line in reader if line.strip(_BLANK_CHARS)), None
    )


class Entry(NamedTuple):
    """A directory listing entry. ``size`` is None for directories."""

    key: str
    size: int | None
    modified_ns: int | None


class Folder:
    """A folder whose files are addressed by key, which is their relative path."""

    def __init__(self, uri: str, filesystem: fs.FileSystem, path: str):
        self.uri = uri
        self.filesystem = filesystem
        self.path = path

    def locate(self, key: str) -> str:
        """Resolve a key to its full path. Keys come from input data, so path traversal is rejected."""
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} is not a path below {self.uri}")
        return f"{self.path}/{key}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self.filesystem.get_file_info(self.path).type == fs.FileType.Directory

    def entries(self, key: str, recursive: bool) -> Iterator[Entry]:
        """List the entries under a key, or under the root if it is empty. A ``recursive`` listing yields only files."""
        for entry in self._children(key):
            if _NON_DATA_FILE_PATTERN.fullmatch(posixpath.basename(entry.key)):
                continue
            if recursive and entry.size is None:
                yield from self.entries(entry.key, recursive)
            else:
                yield entry

    def _children(self, key: str) -> Iterator[Entry]:
        """Yield a directory's direct children. Local listings are lazy; other filesystems return them all at once."""
        path = self.locate(key) if key else self.path
        if not isinstance(self.filesystem, fs.LocalFileSystem):
            file_infos = self.filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        elif os.path.exists(path):
            file_infos = (
                self.filesystem.get_file_info(child.path) for child in os.scandir(path)
            )
        else:
            file_infos = ()
        for info in file_infos:
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                yield Entry(info.path[len(self.path) + 1 :], info.size, info.mtime_ns)

    def size(self, key: str) -> int | None:
        """Return a file's size in bytes, or None if there is no such file."""
        return self.filesystem.get_file_info(self.locate(key)).size

    def chunks(
        self, key: str, start: int = 0, length: int = sys.maxsize
    ) -> Iterator[bytes]:
        """Read a file, or a byte range of it, in chunks of a few megabytes."""
        with self.filesystem.open_input_file(self.locate(key)) as file:
            end = min(file.size(), start + length)
            for offset in range(start, end, _CHUNK_BYTES):
                yield file.read_at(min(_CHUNK_BYTES, end - offset), offset)

    def _open_text(self, key: str) -> TextIO:
        stream = self.filesystem.open_input_stream(
            self.locate(key), buffer_size=1 << 16
        )
        return io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace")

    def first_line(self, key: str) -> str | None:
        """Return the first non-blank line without reading the whole file."""
        with self._open_text(key) as reader:
            return _next_non_blank_line(reader)

    def text_blocks(self, key: str, skip_first_line: bool) -> Iterator[str]:
        """Read a text file in line-aligned blocks of a few megabytes, normalizing line endings to LF."""
        with self._open_text(key) as reader:
            if skip_first_line:
                _next_non_blank_line(reader)
            while block := reader.read(_CHUNK_BYTES):
                yield block + reader.readline()

    @contextmanager
    def create(self, key: str) -> Iterator[NativeFile]:
        """Open a temporary file for writing and move it to ``key`` only after the write completes."""
        target_path = self.locate(key)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
        self.filesystem.create_dir(parent_dir)
        with self.filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        self.filesystem.move(temp_path, target_path)


def open_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve a path or URI the way Spark does, reusing the session's object-store settings."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    uri = (
        hadoop_path.getFileSystem(hadoop_conf)
        .makeQualified(hadoop_path)
        .toString()
        .rstrip("/")
    )
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return Folder(uri, fs.LocalFileSystem(), path)
    if scheme in ("s3", "s3a"):
        s3_filesystem = fs.S3FileSystem(
            endpoint_override=hadoop_conf.get("fs.s3a.endpoint") or None,
            region=hadoop_conf.get("fs.s3a.endpoint.region") or None,
            access_key=hadoop_conf.get("fs.s3a.access.key") or None,
            secret_key=hadoop_conf.get("fs.s3a.secret.key") or None,
            session_token=hadoop_conf.get("fs.s3a.session.token") or None,
        )
        return Folder(uri, s3_filesystem, path.lstrip("/"))
    return Folder(uri, *fs.FileSystem.from_uri(quote(uri, safe=":/@")))
