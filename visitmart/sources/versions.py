"""Versioned folders that allow a table to be updated while it is being read.

A job reads the current version, writes the next one and then commits it. If the job fails at any
point, readers still see a complete version. Each root supports one writer at a time. Nothing is deleted
here; ``superseded`` lists obsolete folders for a retention policy to clean up.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitmart.sources import files
from visitmart.sources.tables import Table, create_empty_df

RUNS_PER_FOLD = 16


@dataclass(frozen=True)
class VersionStore:
    """Numbered version folders under one root. Readers see the latest committed version."""

    spark: SparkSession
    root: str

    def folder(self, number: int) -> str:
        """Return the folder path for a version."""
        return f"{self.root}/{number:08d}"

    def committed(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return sorted(
            map(int, files.list_visible_names(self.spark, f"{self.root}/_committed"))
        )

    def newest(self) -> int | None:
        """Return the latest committed version number. A pointer file avoids listing commits, except after a failure."""
        pointer = files.read_marker_file(self.spark, f"{self.root}/_committed/_newest")
        return (
            int(pointer)
            if pointer and self.is_committed(int(pointer))
            else max(self.committed(), default=None)
        )

    def is_committed(self, number: int) -> bool:
        """Return whether a version has a commit marker."""
        return files.exists(self.spark, self._marker(number))

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        number = self.newest()
        return None if number is None else self.folder(number)

    def next_number(self) -> int:
        """Return the next version number, skipping any used by earlier write attempts."""
        candidates = itertools.count((self.newest() or 0) + 1)
        return next(
            number
            for number in candidates
            if not files.exists(self.spark, self.folder(number))
        )

    def commit(self, number: int) -> None:
        """Make a fully written version visible to readers."""
        files.write_marker_file(
            self.spark, f"{self.root}/_committed/_newest", str(number)
        )
        files.write_marker(self.spark, self._marker(number))

    def superseded(self) -> list[str]:
        """Return the committed folders that new readers no longer need."""
        return [self.folder(number) for number in self.committed()[:-1]]

    def _marker(self, number: int) -> str:
        return f"{self.root}/_committed/{number:08d}"


@dataclass(frozen=True)
class SnapshotTable(VersionStore):
    """A table that stores a full snapshot per version. Suitable for dimensions and summaries."""

    schema: StructType

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if no version is committed."""
        folder = self.current()
        return (
            Table(self.spark, folder, self.schema).read()
            if folder
            else create_empty_df(self.spark, self.schema)
        )

    def write(self, rows: DataFrame, number: int | None = None) -> None:
        """Write and commit version ``number`` (the next one by default). ``rows`` may derive from ``read()``."""
        number = self.next_number() if number is None else number
        Table(self.spark, self.folder(number), self.schema).replace(
            rows.select(*self.schema.names)
        )
        self.commit(number)


@dataclass(frozen=True)
class LogTable(VersionStore):
    """A large append-only table with versions numbered from 0. Write cost is proportional to the rows appended.

    Every 16 versions are compacted into one segment, every 16 of those into a larger one, and so on. Readers therefore
    need few folders and can derive them from the latest version number alone. ``combine`` merges rows with the same
    key during compaction and reads; its result must not depend on how rows are batched or on duplicates.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self) -> DataFrame:
        """Read all committed entries and merge them with ``combine``."""
        return self.combine(self.entries(before=self.next_number()))

    def entries(self, before: int) -> DataFrame:
        """Read the entries appended by versions earlier than ``before``."""
        return self._read(_covering_segments(before))

    def next_number(self) -> int:
        """Return the next version number, equal to the version count. An uncommitted version's number is reused."""
        latest_version = self.newest()
        return 0 if latest_version is None else latest_version + 1

    def write(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append version ``number`` (the next one by default) unless already committed, then read it back."""
        number = self.next_number() if number is None else number
        delta_segment = range(number, number + 1)
        if not self.is_committed(number):
            self._save(delta_segment, rows)
            if len(compacted := _covering_segments(delta_segment.stop)[-1]) > 1:
                prior_segments = [
                    segment
                    for segment in _covering_segments(number)
                    if segment.start in compacted
                ]
                self._save(
                    compacted,
                    self._table(compacted).gather(
                        self.combine(self._read([*prior_segments, delta_segment]))
                    ),
                )
            self.commit(number)
        return self._read([delta_segment])

    def superseded(self) -> list[str]:
        """Return the folders that were compacted into larger segments and are no longer needed."""
        num_versions = self.next_number()
        all_segments = {
            segment
            for number in range(num_versions)
            for segment in (
                range(number, number + 1),
                _covering_segments(number + 1)[-1],
            )
        }
        # A restarted stream may replay its last micro-batch.
        retained_segments = {
            *_covering_segments(num_versions),
            *_covering_segments(max(num_versions - 1, 0)),
            range(num_versions - 1, num_versions),
        }
        return sorted(
            self._table(segment).path for segment in all_segments - retained_segments
        )

    def _table(self, segment: range) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{_segment_name(segment)}",
            self.schema,
            self.partition_by,
        )

    def _read(self, segments: list[range]) -> DataFrame:
        return Table(self.spark, self.root, self.schema).read_folders(
            [_segment_name(segment) for segment in segments]
        )

    def _save(self, segment: range, rows: DataFrame) -> None:
        output_df = (
            rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else rows
        )
        self._table(segment).save(output_df, "overwrite")


def _segment_name(segment: range) -> str:
    return f"versions={segment[0]:08d}_to_{segment[-1]:08d}"


def _covering_segments(num_versions: int) -> list[range]:
    """Return the fewest complete segments that cover the first ``num_versions`` versions, oldest first."""
    segments, segment_size = [], 1
    while num_versions:
        while num_versions % (segment_size * RUNS_PER_FOLD) == 0:
            segment_size *= RUNS_PER_FOLD
        num_versions -= segment_size
        segments.append(range(num_versions, num_versions + segment_size))
    return segments[::-1]
