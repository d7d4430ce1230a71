"""Versioned output with atomic commits.

Each run writes its tables to a new subfolder, then writes a small commit file that points to it:

    output/v000001-5f0c9d2e/<table>/...
    output/_commits/000001.json

Readers only follow commit files. An interrupted run leaves an orphaned subfolder that is never read,
and earlier versions are unaffected.

Incremental versions are compacted in tiers: every 8th version includes the previous 7, every 64th
the previous 63, and so on. A reader therefore opens at most seven versions per tier, and each row is
rewritten once per tier.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macroloom.storage.buckets import Slots, get_bucket_paths
from macroloom.storage.folders import Folder, read_parquet, scratch_folder, staging

COMPACTION_INTERVAL = 8


class CorruptVersionError(RuntimeError):
    """Raised when a committed version has been modified or corrupted."""


@dataclass(frozen=True)
class Versions:
    """The numbered versions in an output folder. Concurrent writers are not supported."""

    root: Folder
    merge_every: int = COMPACTION_INTERVAL
    _notes: dict[int, dict] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def last(self) -> int:
        """Return the latest version number, or 0. Once a commit is cached, only newer ones are looked up."""
        latest = max(self._notes, default=0) or int(
            (self._commits.last_name("*.json") or "0").removesuffix(".json")
        )
        while (self._commits / _commit_name(latest + 1)).exists():
            latest += 1
        return latest

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return list(range(1, self.last() + 1))

    def live(self, as_of: int | None = None) -> list[int]:
        """Return the versions not yet superseded at version `as_of` (default: latest), oldest first."""
        numbers = []
        version = self.last() if as_of is None else as_of
        while version:
            numbers.insert(0, version)
            version = self._since(version) - 1
        return numbers

    def due_for_merging(self) -> list[int]:
        """Return the live versions to compact into the next version."""
        next_version, span = self.last() + 1, 1
        while next_version % (span * self.merge_every) == 0:
            span *= self.merge_every
        return [version for version in self.live() if version > next_version - span]

    def replaced_folders(self) -> list[Folder]:
        """Return superseded folders, needed only to read earlier versions. Cleanup is left to the caller."""
        live_versions = self.live()
        return [
            self.root / self.notes(version)["folder"]
            for version in self.numbers()
            if version not in live_versions
        ]

    def notes(self, version: int) -> dict:
        """Return a version's commit metadata. Commits are immutable, so the result is cached."""
        if version not in self._notes:
            try:
                commit = self._commits.read_json(_commit_name(version))
            except (ValueError, Py4JJavaError) as error:
                raise CorruptVersionError(
                    f"commit {version} of {self.root.path} is unreadable"
                ) from error
            if not {"folder", "bytes", "since"} <= set(commit):
                raise CorruptVersionError(
                    f"commit {version} of {self.root.path} is incomplete"
                )
            self._notes[version] = commit
        return self._notes[version]

    def last_notes(self) -> dict:
        """Return the latest commit metadata, or an empty dict before the first commit."""
        latest = self.last()
        return self.notes(latest) if latest else {}

    def open(self, version: int) -> Folder:
        """Return a version's folder after validating its size against the commit metadata."""
        commit = self.notes(version)
        folder = self.root / commit["folder"]
        if folder.size() != commit["bytes"]:
            raise CorruptVersionError(
                f"{folder.path} has changed since it was committed"
            )
        return folder

    def latest(self) -> Folder | None:
        """Return the latest version's folder, or None before the first commit."""
        latest = self.last()
        return self.open(latest) if latest else None

    def load_all(
        self,
        name: str,
        schema: StructType | str | None = None,
        numbers: Iterable[int] | None = None,
        slots: Slots = None,
    ) -> DataFrame:
        """Read an incrementally written table across the given versions (default: all live versions).

        `slots` prunes the read to the matching buckets, which may also contain other entities.
        """
        tables = [
            self.open(version) / name
            for version in (self.live() if numbers is None else numbers)
        ]
        return read_parquet(
            self.root.spark,
            [path for table in tables for path in get_bucket_paths(table, slots)],
            schema,
        )

    @contextmanager
    def new(
        self, replacing: Sequence[int] | None = None, **metadata: object
    ) -> Iterator[Folder]:
        """Yield a new version's folder and commit it with `metadata` if the block succeeds.

        The version supersedes all earlier ones, or only the most recent live ones listed in `replacing`.
        """
        version = self.last() + 1
        since = (
            1
            if replacing is None
            else self._since(replacing[0]) if replacing else version
        )
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        folder = self.root / name
        yield folder
        commit = {**metadata, "folder": name, "bytes": folder.size(), "since": since}
        self._commits.create_json(_commit_name(version), commit)

    def staging(self) -> AbstractContextManager[Folder]:
        """Provide a staging folder under the output root that is deleted when the block exits."""
        return staging(self.root.spark, self.root)

    def _since(self, version: int) -> int:
        """Return the earliest version covered by the given version."""
        return self.notes(version)["since"]

    @property
    def _commits(self) -> Folder:
        return self.root / "_commits"


def job_output(spark: SparkSession, out_dir: str | None, job_name: str) -> Versions:
    """Return the versioned output at `out_dir`, or in a new scratch folder if none is given."""
    return Versions(
        Folder(spark, out_dir) if out_dir else scratch_folder(spark, job_name)
    )


def _commit_name(version: int) -> str:
    return f"{version:06d}.json"
