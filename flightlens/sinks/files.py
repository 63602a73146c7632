"""File operations for the sinks, on any file system that Spark can write to."""

import copy
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

# Check up to this many subdirectories individually, so the cost does not grow with the parent directory.
MAX_PROBES = 256


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return [status.getPath().getName() for status in statuses]

    def numbers(self, key: str, ranges: Sequence[range] | None = None) -> list[int]:
        """Return the sorted values of the ``<key>=<number>`` partitions, optionally limited to ``ranges``."""
        if (
            ranges is not None
            and sum(len(span[: MAX_PROBES + 1]) for span in ranges) <= MAX_PROBES
        ):
            return sorted(
                number
                for number in set().union(*ranges)
                if (self / f"{key}={number}").exists()
            )
        existing = sorted(
            int(name.partition("=")[2]) for name in self.names(f"{key}=*[0-9]")
        )
        return [
            number
            for number in existing
            if ranges is None or any(number in span for span in ranges)
        ]

    def make_folder(self) -> "Location":
        """Create this directory if it does not exist, and return it."""
        if not self.exists():
            self._files.mkdirs(self._path)
        return self

    def set_modified(self, ts_ms: int) -> None:
        """Set the file's modification time, if the file system supports it."""
        self._files.setTimes(self._path, ts_ms, -1)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not publish {target.path}")

    def add_once(self, name: str, write_fn: Callable[["Location"], None]) -> None:
        """Atomically create the file or subdirectory ``name``, unless it already exists.

        ``write_fn`` writes to a hidden temporary path, which is then renamed into place. Zero-byte
        output is discarded instead.
        """
        target = self / name
        if target.exists():
            return
        tmp = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(tmp)
        if self._files.getContentSummary(tmp._path).getLength() == 0:
            self._files.delete(tmp._path, True)
        else:
            tmp.rename(target)
