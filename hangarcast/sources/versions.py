"""Versioned job output that is replaced atomically, without deleting earlier versions.

Each run writes a new numbered folder and then commits it by creating a marker file::

    matrix/000001-run-5f0c9a1e/{rows,libsvm,quarantine}
    matrix/000002-run-b77d03c4/{rows,libsvm,quarantine}
    matrix/_finished/000001-run-5f0c9a1e

Readers use the latest committed version, here the first. An interrupted run is never visible,
so the previous version stays current. Each location supports one writer at a time.

A stream can commit hundreds of thousands of versions. Markers therefore roll over into
``_finished-1``, ``_finished-2`` and so on, and a run never needs to list them all.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hangarcast.runtime import hadoop_path

MARKERS_PER_FOLDER = 128

_NAME = re.compile(r"([0-9]+)-([A-Za-z0-9_.-]+)-[0-9a-f]{8}")


@dataclass(frozen=True, order=True)
class Version:
    """The output folder of one run. ``tag`` is the caller's name for the run."""

    number: int
    tag: str
    folder: str

    def path(self, part: str) -> str:
        """Return the path of one of this version's outputs."""
        return f"{self.folder}/{part}"


class VersionedFolder:
    """An output location and its committed versions."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._known: dict[int, Version] = {}

    def is_in_use(self) -> bool:
        """Return whether a run has ever started at this location."""
        return self._exists(self._markers(0))

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        upper = 1
        while self._exists(self._markers(upper)):
            upper *= 2
        num_folders = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda i: not self._exists(self._markers(i)),
        )
        listings = (
            self._named_in(self._markers(i)) for i in reversed(range(num_folders))
        )
        return next((versions[-1].number for versions in listings if versions), 0)

    def numbered(self, number: int) -> Version:
        """Return a committed version by number. Numbers are consecutive and start at 1."""
        if number not in self._known:
            versions = self._named_in(self._markers(number // MARKERS_PER_FOLDER))
            self._known = {version.number: version for version in versions}
        return self._known[number]

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.numbered(number) for number in range(1, self.last_number() + 1)]

    def latest(self) -> Version:
        """Return the latest committed version."""
        if not (number := self.last_number()):
            raise FileNotFoundError(f"No run has finished in {self._location}")
        return self.numbered(number)

    def has_finished(self, tag: str) -> bool:
        """Return whether a committed version has this tag. Each run indexes the previous tag."""
        last = self.last_number()
        return last > 0 and (
            self.numbered(last).tag == tag or self._exists(self._tag_file(tag))
        )

    def abandoned_folders(self) -> list[str]:
        """Return the folders of uncommitted runs that a committed version has superseded."""
        committed = self.versions()
        uncommitted = sorted({*self._named_in(self._location)} - {*committed})
        return [
            run.folder
            for run in uncommitted
            if committed and run.number <= committed[-1].number
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the folders that are safe to expire, provided each version replaces the last."""
        return [run.folder for run in self.versions()[:-1]] + self.abandoned_folders()

    @contextmanager
    def publish(self, tag: str = "run") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block succeeds."""
        last = self.last_number()
        name = f"{last + 1:06d}-{tag}-{uuid.uuid4().hex[:8]}"
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"A tag may hold letters, digits, '_', '.' and '-', got {tag!r}"
            )
        marker_folder = self._markers((last + 1) // MARKERS_PER_FOLDER)
        file_system, marker = hadoop_path(self._spark, f"{marker_folder}/{name}")
        file_system.mkdirs(marker.getParent())
        if last:
            _, tag_file = hadoop_path(
                self._spark, self._tag_file(self.numbered(last).tag)
            )
            file_system.createNewFile(tag_file)
        yield Version(last + 1, tag, f"{self._location}/{name}")
        if self.last_number() != last:
            raise RuntimeError(
                f"Another run finished in {self._location} while this one wrote"
            )
        file_system.create(marker, False).close()

    def _markers(self, folder_number: int) -> str:
        return f"{self._location}/_finished" + (
            f"-{folder_number}" if folder_number else ""
        )

    def _tag_file(self, tag: str) -> str:
        return f"{self._location}/_tags/tag-{tag}"

    def _exists(self, location: str) -> bool:
        file_system, path = hadoop_path(self._spark, location)
        return file_system.exists(path)

    def _named_in(self, folder: str) -> list[Version]:
        file_system, path = hadoop_path(self._spark, folder)
        if not file_system.exists(path):
            return []
        # Fetch the listing from the JVM as a single string to avoid a Py4J call per name.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
        names = re.findall(
            r"/([\w.-]+)[,}]", apache.commons.lang3.ArrayUtils.toString(paths)
        )
        return sorted(
            Version(int(match[1]), match[2], f"{self._location}/{match[0]}")
            for match in map(_NAME.fullmatch, names)
            if match
        )


def resolve_current_path(spark: SparkSession, location: str, part: str) -> str:
    """Return the path of ``part`` in the latest version, or ``location`` if it is unversioned."""
    folder = VersionedFolder(spark, location)
    return folder.latest().path(part) if folder.is_in_use() else location
