"""Atomic, versioned writes that never overwrite data that concurrent readers may be using."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from moundline.sources.files import Folder, find_last_used_number


@dataclass(frozen=True)
class TableVersion:
    """A committed write: its version number, kind, load name and path."""

    number: int
    kind: str
    load: str
    path: str


class VersionStore:
    """Numbered version folders under one root, with a single writer at a time.

    Each write goes to a new folder and is committed by a marker. Partial writes are never visible,
    and older versions are retained for active readers. Markers are looked up by version number and
    by load name, so a writer never has to list earlier versions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._markers = Folder(spark, f"{root}/_finished")
        self._attempts = Folder(spark, f"{root}/_loads")

    def finished(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        return [self._version(name) for name in self._markers.matching("*/[0-9]*")]

    def numbered(self, number: int) -> TableVersion | None:
        """Return the committed version with this number, if any."""
        return next(map(self._version, self._markers.child(str(number)).names()), None)

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return self.numbered(find_last_used_number(self.numbered))

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        attempts = map(self._version, self._attempts.child(load).names())
        return any(attempt == self.numbered(attempt.number) for attempt in attempts)

    @contextmanager
    def add(self, kind: str, load: str = "") -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        number = find_last_used_number(self.numbered) + 1
        name = f"{number:09d}-{kind}-{uuid.uuid4().hex[:8]}-{load}"
        yield f"{self._root}/{name}"
        if load:
            self._attempts.child(load).mark(name)
        self._markers.child(str(number)).mark(name)

    def _version(self, name: str) -> TableVersion:
        number, kind, _, load = name.split("-", maxsplit=3)
        return TableVersion(int(number), kind, load, f"{self._root}/{name}")
