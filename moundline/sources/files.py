"""Basic file operations on any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from copy import copy
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory handle for listing entries and writing small marker files. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return a handle to a subdirectory, which need not exist."""
        subdir = copy(self)
        subdir._root = self._entry(name)
        return subdir

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry's name matches a glob pattern."""
        return bool(self._files.globStatus(self._entry(pattern)))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of entries whose relative path matches a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def mark(self, name: str) -> None:
        """Create an empty file. Creation is atomic, so it can serve as a completion marker."""
        self._files.create(self._entry(name)).close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value as JSON. The file is only committed by a later marker or rename."""
        with closing(self._files.create(self._entry(name))) as file:
            file.write(json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        """Read a value written by `write_json`."""
        with closing(self._files.open(self._entry(name))) as file:
            return json.loads(file.readAllBytes())

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry; the target must not already exist."""
        target = self._entry(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise FileExistsError(f"could not move {name} to {target}")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


def find_last_used_number(is_used: Callable[[int], Any]) -> int:
    """Return the last used number in a contiguous sequence from 1 (0 if none) in O(log n) probes."""
    upper_bound = 1
    while is_used(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not is_used(n),
        )
        - 1
    )
