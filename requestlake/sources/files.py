"""Helpers for small metadata files on any file system that Spark is configured for."""

import uuid
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import SparkSession

from requestlake.errors import ConcurrentWriteError

# UTC timestamp format for raw file, model and report names. Names sort chronologically.
TIMESTAMP_FORMAT = "%Y%m%dT%H%M%SZ"

# Folders created by this run. Nothing outside them is ever deleted.
_OWN_FOLDERS: set[str] = set()


def format_utc_now() -> str:
    """Return the current UTC time formatted with ``TIMESTAMP_FORMAT``."""
    return datetime.now(UTC).strftime(TIMESTAMP_FORMAT)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not folder_path.isAbsolute():
            folder_path = self._files.makeQualified(folder_path)
        self.path = folder_path.toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def own_child(self, name: str) -> str:
        """Register a subfolder as owned by this run and return its path. It must not exist yet."""
        if self.has(name):
            raise ConcurrentWriteError(f"{self.child(name)} was made by another job.")
        _OWN_FOLDERS.add(self.child(name))
        return self.child(name)

    def remove_if_own(self, name: str) -> None:
        """Delete an entry only if it or one of its parents was registered with ``own_child``."""
        path_prefixes = accumulate(name.split("/"), "{}/{}".format)
        if any(self.child(folder) in _OWN_FOLDERS for folder in path_prefixes):
            self._files.delete(self._locate(name), True)

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """List the matching entries as sorted paths relative to this folder."""
        return sorted(self.sizes(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the relative path of each matching entry to its size in bytes."""
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in self._files.globStatus(self._locate(pattern)) or []
        }

    def total_bytes(self, name: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        if not self.has(name):
            return 0
        return self._files.getContentSummary(self._locate(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``ConcurrentWriteError`` if the target already exists."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._locate(name), target):
            raise ConcurrentWriteError(
                f"{self.child(new_name)} was written by another job."
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def stamped_name(self, prefix: str, suffix: str = "") -> str:
        """Build a ``<prefix>_<UTC timestamp><suffix>`` name that is unique regardless of suffix."""
        timestamp = datetime.now(UTC)
        while self.glob(f"{prefix}_{timestamp:{TIMESTAMP_FORMAT}}*"):
            timestamp += timedelta(seconds=1)
        return f"{prefix}_{timestamp:{TIMESTAMP_FORMAT}}{suffix}"

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
