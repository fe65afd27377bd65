"""File listings and small metadata files, on any file system that Spark can access.

Endpoints and credentials come from the session's Hadoop configuration, such as
``spark.hadoop.fs.s3a.endpoint``. Data records are read by Spark scans, never by this module.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

EPOCH = datetime(1970, 1, 1)

# Each ViewFs instance serves one load, so Hadoop should not cache it for the life of the process.
_DISABLE_CACHE_CONF = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}


@dataclass(frozen=True, order=True)
class FileStatus:
    """File or folder metadata. ``path`` is a full, unescaped URI; ``modified_at`` is in UTC."""

    path: str
    size: int
    modified_at: datetime
    is_folder: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopStorage:
    """Wrapper for the Hadoop ``FileSystem`` calls that PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of a path, as it appears in listings."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def status(self, path: str) -> FileStatus | None:
        """Return the status of a path, or ``None`` if it does not exist."""
        fs, hadoop_path = self.locate(path)
        return (
            _to_file_status(fs.getFileStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else None
        )

    def children(self, folder: str) -> list[FileStatus]:
        """List a folder's direct children, sorted by path. A missing folder is treated as empty."""
        return sorted(map(_to_file_status, self._statuses(folder)))

    def names(self, folder: str) -> list[str]:
        """List only the names of a folder's children, which is faster than :meth:`children`."""
        return sorted(status.getPath().getName() for status in self._statuses(folder))

    def read_lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a file."""
        fs, hadoop_path = self.locate(path)
        io = self._jvm.java.io
        reader = io.BufferedReader(io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
        with closing(reader):
            while (line := reader.readLine()) is not None:
                yield line

    def create(self, path: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` instead of overwriting."""
        fs, hadoop_path = self.locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another job in the meantime")

    def make_visible(self, paths: Iterable[str]) -> tuple[list[str], dict[str, str]]:
        """Return the paths and reader options needed to scan these files, including hidden ones.

        Spark's scans skip names that start with ``_`` or ``.``. Each such file is mounted under a
        non-hidden name in a Hadoop ViewFs, so executors can read it in place.
        """
        mount_table = f"v{uuid.uuid4().hex}"
        visible_paths = []
        options = {}
        for index, path in enumerate(paths):
            if path.rpartition("/")[2].startswith(("_", ".")):
                target = self._path_class(path).toUri().toString()
                options |= {
                    f"fs.viewfs.mounttable.{mount_table}.link./{index}.csv": target,
                    **_DISABLE_CACHE_CONF,
                }
                path = f"viewfs://{mount_table}/{index}.csv"
            visible_paths.append(path)
        return visible_paths, options

    def _statuses(self, folder: str):
        fs, hadoop_path = self.locate(folder)
        return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _to_file_status(status) -> FileStatus:
    modified_at = EPOCH + timedelta(milliseconds=status.getModificationTime())
    return FileStatus(
        status.getPath().toString(), status.getLen(), modified_at, status.isDirectory()
    )
