"""File-based storage with a commit log for atomic, exactly-once batch appends.

Each write goes to a new folder under `parts/`. It becomes visible only when the next numbered file
under `commits/` lists it, so readers never see partial writes. Files are never overwritten or
deleted, which gives readers snapshot isolation.

Only one job may write at a time. A write fails if another job commits while it is in progress, but
simultaneous commits are only detected on file systems whose rename refuses to overwrite, such as HDFS.
"""

from __future__ import annotations

import functools
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clickwake.storage import Folder
from clickwake.tables.base import Batch

log = logging.getLogger(__name__)

# Compaction starts once more than this many parts are open (eligible for compaction).
MAX_OPEN_PARTS = 8
# Append-only parts of at least this size justify their own commit entry and are never auto-compacted.
FULL_PART_BYTES = 16 << 30


class Part(NamedTuple):
    """A set of data files, either managed under the journal's `parts/` or external at a full URI."""

    location: str
    size: int

    @property
    def is_own(self) -> bool:
        return self.location.startswith("parts/")


class _Commit(NamedTuple):
    number: int
    parts: list[Part]
    batches: dict[str, int]
    layout: list[str]


class Journal:
    """An append-only, file-backed dataset. Without a schema, it can serve as a quarantine table.

    `combine` merges consecutive parts into the rows of a single part during compaction. Provide it
    when later parts supersede rows in earlier ones; by default, parts are simply unioned.
    `layout` lists a table's columns and key. Readers may declare a subset; writers must declare all.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
        combine: Callable[[Sequence[Part]], DataFrame] | None = None,
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._format = file_format
        self._options = {"mergeSchema": schema is None, **(options or {})}
        self._combine = combine
        self._layout = list(layout)
        self._commits = Folder(spark, f"{self.path}/commits")
        self._seen = self._load(0)

    def parts(self) -> list[Part]:
        """Return the parts in the latest commit, oldest first."""
        return self._latest().parts

    def has(self, batch: Batch) -> bool:
        last_batch_number = self._latest().batches.get(batch.writer)
        return last_batch_number is not None and batch.number <= last_batch_number

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the given parts, or all parts in the latest commit by default."""
        parts = self.parts() if parts is None else parts
        if not parts:
            columns = (
                [F.inline(F.array().cast(ArrayType(self._schema)))]
                if self._schema
                else []
            )
            return self.spark.range(0).select(columns).limit(0)
        # External parts may have their own partition layout, so each is scanned separately.
        scans = [
            self._scan([part.location]).select(self._schema.names)
            for part in parts
            if not part.is_own
        ]
        if managed_paths := [
            f"{self.path}/{part.location}" for part in parts if part.is_own
        ]:
            scans.append(self._scan(managed_paths))
        return functools.reduce(DataFrame.union, scans)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows as a new part, unless this batch has already been committed."""
        base_commit = self._latest()
        if batch is None or not self.has(batch):
            self._commit(
                base_commit,
                [*base_commit.parts, self._write_part(base_commit, df)],
                batch,
            )
            self.compact(self._first_due_for_compaction())

    def adopt(self, path: str) -> None:
        """Register existing files as an external part without copying them. They must match the journal's schema."""
        base_commit = self._latest()
        folder = Folder(self.spark, path)
        self._commit(
            base_commit, [*base_commit.parts, Part(folder.uri(), folder.size())]
        )

    def compact(self, start_index: int = 0, keep: str = "true") -> None:
        """Compact the parts from `start_index` onward into one, retaining rows that match the predicate `keep`."""
        base_commit = self._latest()
        if parts_to_compact := base_commit.parts[start_index:]:
            log.info("compacting %d parts of %s", len(parts_to_compact), self.path)
            df = (self._combine or self.read)(parts_to_compact).where(keep)
            self._commit(
                base_commit,
                [*base_commit.parts[:start_index], self._write_part(base_commit, df)],
            )

    def unused_paths(self, kept_versions: int = 100) -> list[str]:
        """List the folders orphaned by compactions and failed writes before the latest `kept_versions` versions.

        They are safe to delete, as neither an active writer nor a reader of those versions needs them.
        """
        oldest_commit = self._load(max(self._latest().number - kept_versions + 1, 0))
        referenced_locations = {part.location for part in oldest_commit.parts}
        names = (
            name
            for name in Folder(self.spark, f"{self.path}/parts").names()
            if name < _format_commit_number(oldest_commit.number + 1)
        )
        return [
            f"{self.path}/parts/{name}"
            for name in names
            if f"parts/{name}" not in referenced_locations
        ]

    def _first_due_for_compaction(self) -> int:
        """Return the index of the oldest open part that is no larger than all later parts combined.

        Compacting from there keeps part sizes decreasing geometrically, so the part count stays low
        and each row is rewritten only a logarithmic number of times, however long a stream runs.
        Returns the number of parts if no compaction is due.
        """
        sizes = [part.size for part in self.parts()]
        full_indexes = (
            index
            for index, size in enumerate(sizes)
            if size >= FULL_PART_BYTES and not self._combine
        )
        open_indexes = range(max(full_indexes, default=-1) + 1, len(sizes))
        if len(open_indexes) > MAX_OPEN_PARTS:
            for index in open_indexes[:-1]:
                if sizes[index] <= sum(sizes[index + 1 :]):
                    return index
        return len(sizes)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, self._format, self._schema, **self._options)

    def _write_part(self, base_commit: _Commit, df: DataFrame) -> Part:
        location = (
            f"parts/{_format_commit_number(base_commit.number + 1)}-{uuid4().hex}"
        )
        df.write.save(f"{self.path}/{location}", self._format, **self._options)
        return Part(location, Folder(self.spark, f"{self.path}/{location}").size())

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search. Commit numbers have no gaps, so no file listing is needed."""
        number, step = self._seen.number, 1
        while step:
            exists = self._commits.has(f"{_format_commit_number(number + step)}.json")
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if number != self._seen.number:
            self._seen = self._load(number)
        return self._seen

    def _load(self, number: int) -> _Commit:
        if number == 0:
            return _Commit(0, [], {}, self._layout)
        metadata = json.loads(
            self._commits.read(f"{_format_commit_number(number)}.json")
        )
        if unknown := set(self._layout) - set(metadata["layout"]):
            raise ValueError(
                f"{self.path} is declared with {sorted(unknown)}, but holds {metadata['layout']}"
            )
        return _Commit(
            number,
            [Part(*part) for part in metadata["parts"]],
            metadata["batches"],
            metadata["layout"],
        )

    def _commit(
        self, base_commit: _Commit, parts: list[Part], batch: Batch | None = None
    ) -> None:
        if omitted := set(base_commit.layout) - set(self._layout):
            raise ValueError(
                f"{self.path} also holds {sorted(omitted)}, which this write would lose"
            )
        batches = base_commit.batches | ({batch.writer: batch.number} if batch else {})
        commit = base_commit._replace(
            number=base_commit.number + 1, parts=parts, batches=batches
        )
        self._commits.create(
            f"{_format_commit_number(commit.number)}.json", json.dumps(commit._asdict())
        )
        self._seen = commit


def _format_commit_number(number: int) -> str:
    """Zero-pad a commit number so that it sorts lexicographically."""
    return f"{number:012d}"
