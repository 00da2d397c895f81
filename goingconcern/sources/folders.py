"""Small-file I/O and versioned folders on any filesystem that Spark can access.

Every write of a table, model or bookmark goes to a new numbered subfolder and becomes visible only
once an empty commit marker is created there. Commits need no rename or delete, so they are atomic
on object stores too, and readers never see partial output from an interrupted job.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d+)\.([\w-]+)")


def escape_glob(path: str) -> str:
    """Escape a path so that Spark and Hadoop don't interpret it as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A folder path on a Hadoop-compatible filesystem. The folder may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as used in Spark file listings."""
        filesystem, hadoop_path = self._locate(self.path)
        return filesystem.makeQualified(hadoop_path).toString()

    def names(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names of entries matching a glob pattern, in descending order."""
        filesystem, hadoop_path = self._locate(f"{escape_glob(self.path)}/{pattern}")
        return (
            status.getPath().getName()
            for status in reversed(filesystem.globStatus(hadoop_path) or ())
        )

    def holders(self, pattern: str) -> list[str]:
        """Return the parent folder name of each glob match, in ascending order."""
        filesystem, hadoop_path = self._locate(f"{escape_glob(self.path)}/{pattern}")
        statuses = filesystem.globStatus(hadoop_path) or ()
        return [status.getPath().getParent().getName() for status in statuses]

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        filesystem, hadoop_path = self._locate((self / name).path)
        return filesystem.exists(hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        filesystem, hadoop_path = self._locate(self.path)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        filesystem, hadoop_path = self._locate(self.path)
        filesystem.mkdirs(hadoop_path)

    def create_file(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        filesystem, hadoop_path = self._locate((self / name).path)
        with closing(filesystem.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.create_file(name, json.dumps(value, indent=1))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        filesystem, hadoop_path = self._locate((self / name).path)
        with closing(filesystem.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())


@dataclass(frozen=True)
class Version:
    """A single versioned write. Its label identifies the run, load or batch that produced it."""

    number: int
    label: str
    folder: Folder

    @property
    def name(self) -> str:
        """The name of the version's folder."""
        return self.folder.path.rpartition("/")[2]


@dataclass(frozen=True)
class VersionStore:
    """Manages the versions in a folder. Supports concurrent readers but only a single writer."""

    root: Folder

    def _begun(self, label: str | None = None) -> Iterator[Version]:
        pattern = "v*" if label is None else f"v*.{escape_glob(label)}"
        matches = map(_VERSION_NAME.fullmatch, self.root.names(pattern))
        return (
            Version(int(match[1]), match[2], self.root / match[0])
            for match in matches
            if match
        )

    def committed(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by label.

        Commit markers are checked lazily, so finding the latest stays cheap with a long history.
        """
        return (
            version
            for version in self._begun(label)
            if version.folder.holds(_COMMIT_MARKER)
        )

    def all_committed(self) -> list[Version]:
        """Return all committed versions, oldest first, using a single glob for commit markers."""
        matches = map(
            _VERSION_NAME.fullmatch, self.root.holders(f"v*/{_COMMIT_MARKER}")
        )
        return [
            Version(int(match[1]), match[2], self.root / match[0])
            for match in matches
            if match
        ]

    def has(self, label: str | None = None) -> bool:
        """Return whether a committed version exists, optionally filtered by label."""
        return any(self.committed(label))

    def latest(self, label: str | None = None) -> Version:
        """Return the latest committed version, optionally filtered by label."""
        for version in self.committed(label):
            return version
        raise FileNotFoundError(f"Nothing has been committed to {self.root.path}")

    @contextmanager
    def new(self, label: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        next_number = 1 + next((version.number for version in self._begun()), 0)
        name = f"v{next_number:08d}.{label}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"Use only letters, digits, '_' and '-' in the label {label!r}"
            )
        version = Version(next_number, label, self.root / name)
        yield version
        version.folder.create_file(_COMMIT_MARKER)
        logger.info("Committed %s", version.folder.path)
