"""Versioned Parquet tables that support rewrites and replays without losing or duplicating rows.

Each write creates a ``rev=NNNNNN`` directory and finishes by creating a commit marker. The marker may
include a watermark (``mark``): an increasing number, such as a batch ID or a date, that tracks how much
input has been processed. Data and watermark become visible atomically, so a write at or below the current
watermark is a replay and is skipped. Concurrent writers are not supported.

Each revision also stores a manifest of the revisions that make up the table. Only the latest manifest
is read, so the cost of a commit does not depend on the number of previous commits.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.functions.text import quoted
from tieout.storage import files

_COMMIT_MARKER = "_FINISHED"
_MANIFEST_FILE = "_manifest.json"

# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = ""


class Revision(NamedTuple):
    number: int
    path: str
    mark: int | None


def _parse_revision_number(path: str) -> int:
    return int(path.rpartition("rev=")[2])


def date_to_watermark(day: date) -> int:
    """Encode a date as a YYYYMMDD integer watermark."""
    return day.year * 10_000 + day.month * 100 + day.day


def watermark_to_date(mark: int | None) -> date | None:
    """Decode a watermark produced by ``date_to_watermark``."""
    return None if mark is None else date(mark // 10_000, mark // 100 % 100, mark % 100)


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet().limit(0)


class RevisionStore:
    """Manages the numbered revision directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_used: int | None = None

    def _path(self, number: int) -> str:
        return f"{self.root}/rev={number:06d}"

    def _last_number(self) -> int:
        """Return the highest revision number in use. Lists the root once, then only probes for the next number."""
        number = self._last_used
        if number is None:
            number = max(
                map(
                    _parse_revision_number, files.glob(self.spark, f"{self.root}/rev=*")
                ),
                default=0,
            )
        while files.exists(self.spark, self._path(number + 1)):
            number += 1
        self._last_used = number
        return number

    def _finished_among(self, pattern: str) -> list[Revision]:
        markers = (
            marker.rpartition(f"/{_COMMIT_MARKER}")
            for marker in files.glob(self.spark, f"{pattern}/{_COMMIT_MARKER}*")
        )
        return sorted(
            Revision(
                _parse_revision_number(path), path, int(suffix[1:]) if suffix else None
            )
            for path, _, suffix in markers
        )

    def finished(self) -> list[Revision]:
        """Return all committed revisions, oldest first."""
        return self._finished_among(f"{self.root}/rev=*")

    def latest(self) -> Revision | None:
        """Return the latest committed revision, if any."""
        for number in range(self._last_number(), 0, -1):
            if committed := self._finished_among(self._path(number)):
                return committed[0]
        return None

    @contextmanager
    def new(self, mark: int | None = None) -> Iterator[str]:
        """Yield the path of a new revision and commit it unless the block raises."""
        path = self._path(self._last_number() + 1)
        yield path
        files.create_file(
            self.spark,
            f"{path}/{_COMMIT_MARKER}" + ("" if mark is None else f"_{mark}"),
        )


@dataclass(frozen=True)
class _Manifest:
    """Table state as of revision ``number``. ``spans`` maps each partition to its inclusive revision ranges."""

    number: int = 0
    mark: int | None = None
    spans: dict[str, list[list[int]]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def revisions_of(self, partition: str) -> list[int]:
        return [
            number
            for first, last in self.spans.get(partition, ())
            for number in range(first, last + 1)
        ]


class _ParquetTable(RevisionStore):
    """Base class for versioned Parquet tables with a fixed schema.

    The optional ``partition_by`` column must contain non-null dates, integers or simple strings, with
    cardinality low enough for a directory listing (e.g. days or months). ``notes`` holds small JSON
    metadata values that are committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        super().__init__(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._known = _Manifest()

    @property
    def _manifest(self) -> _Manifest:
        if self._known.number != self._last_number() and (latest := self.latest()):
            self._known = _Manifest(
                **json.loads(
                    files.read_file(self.spark, f"{latest.path}/{_MANIFEST_FILE}")
                )
            )
        return self._known

    @property
    def mark(self) -> int | None:
        """The current watermark, which tracks how much input has been processed."""
        return self._manifest.mark

    @property
    def notes(self) -> Mapping[str, Any]:
        """The latest committed value for each metadata key."""
        return self._manifest.notes

    def has_reached(self, mark: int | None) -> bool:
        """Return whether a write with this watermark would be a replay."""
        return (
            mark is not None
            and (current_mark := self.mark) is not None
            and mark <= current_mark
        )

    def partitions(self) -> list[str]:
        """Return all written partition values as sorted strings, including empty partitions."""
        return sorted(self._manifest.spans)

    def partitions_in(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            str(value)
            for (value,) in rows.select(self.partition_by).distinct().collect()
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        manifest = self._manifest
        selected = sorted(
            manifest.spans if partitions is None else set(map(str, partitions))
        )
        return self._load(
            [
                self._folder(number, partition)
                for partition in selected
                for number in manifest.revisions_of(partition)
            ]
        )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced revisions, which a retention policy can archive or delete."""
        manifest = self._manifest
        referenced = {
            number
            for partition in manifest.spans
            for number in manifest.revisions_of(partition)
        }
        return [
            revision.path
            for revision in self.finished()[:-1]
            if revision.number not in referenced
        ]

    def _folder(self, number: int, partition: str) -> str:
        return (
            f"{self._path(number)}/{self.partition_by}={partition}"
            if self.partition_by
            else self._path(number)
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema.names)).to(self.schema)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*map(quoted, self.schema.names))

    def _spans_with(
        self, spans: list[list[int]], number: int, notes: Mapping[str, Any]
    ) -> list[list[int]]:
        """Return a partition's revision ranges after writing revision ``number``. Overwrites by default."""
        return [[number, number]]

    def _commit(
        self,
        rows: DataFrame,
        mark: int | None,
        notes: Mapping[str, Any] | None,
        partitions: Iterable[object] = (),
    ) -> None:
        if self.has_reached(mark):
            return
        previous = self._manifest
        with self.new(mark) as path:
            # Writes touch few partitions, so skip the shuffle and let each task write its own rows.
            self._conform(rows).write.parquet(path, partitionBy=self.partition_by)
            number, written_partitions, notes = (
                _parse_revision_number(path),
                [_UNPARTITIONED],
                {**previous.notes, **(notes or {})},
            )
            if self.partition_by:
                for value in partitions:
                    files.make_folder(self.spark, self._folder(number, str(value)))
                written_partitions = [
                    folder.rpartition("=")[2]
                    for folder in files.glob(self.spark, self._folder(number, "*"))
                ]
            spans = {
                partition: self._spans_with(
                    previous.spans.get(partition, []), number, notes
                )
                for partition in written_partitions
            }
            manifest = _Manifest(
                number,
                previous.mark if mark is None else mark,
                previous.spans | spans,
                notes,
            )
            files.create_file(
                self.spark,
                f"{path}/{_MANIFEST_FILE}",
                json.dumps(vars(manifest)).encode(),
            )
        self._known = manifest


class SnapshotTable(_ParquetTable):
    """A table that is fully overwritten on each write."""

    def write(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        self._commit(rows, None, notes)

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it from ``build_fn`` if it has no committed revision."""
        if not self.latest():
            self.write(build_fn())
        return self.read()


def save_table(rows: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``rows`` and read it back."""
    table = SnapshotTable(rows.sparkSession, root, rows.schema)
    table.write(rows)
    return table.read()


class AppendTable(_ParquetTable):
    """An append-only table."""

    def append(
        self,
        rows: DataFrame,
        mark: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        self._commit(rows, mark, notes)

    def read_at(self, mark: int) -> DataFrame:
        """Read the rows appended with the given watermark. Avoids a full listing for the latest revision."""
        if (latest := self.latest()) and latest.mark == mark:
            return self._load([latest.path])
        return self._load(
            [revision.path for revision in self.finished() if revision.mark == mark]
        )

    def _spans_with(
        self, spans: list[list[int]], number: int, notes: Mapping[str, Any]
    ) -> list[list[int]]:
        if spans and spans[-1][1] == number - 1:
            return [*spans[:-1], [spans[-1][0], number]]
        return [*spans, [number, number]]


class MergedTable(_ParquetTable):
    """A merge-on-read table of keyed state, where each batch writes only the keys it changes.

    ``merge_fn`` reduces rows to one per key and must give the same result when reapplied to its own output.
    Compaction is tiered: whenever ``fan_in`` revisions cover the same number of batches, they are merged into
    one. This keeps both write and read amplification logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        super().__init__(spark, root, schema)
        self._merge = merge_fn
        self._fan_in = fan_in

    def add(self, changes: DataFrame, mark: int) -> None:
        """Merge a batch of changes into the table. ``changes`` must match the table schema."""
        manifest = self._manifest
        revisions_per_tier = self._fan_in - 1
        retained_counts = manifest.notes.get("batches", [])
        batch_count = 1
        while (
            retained_counts[-revisions_per_tier:] == [batch_count] * revisions_per_tier
        ):
            retained_counts = retained_counts[:-revisions_per_tier]
            batch_count = batch_count * self._fan_in
        rows = self._conform(changes)
        if revisions_to_compact := manifest.revisions_of(_UNPARTITIONED)[
            len(retained_counts) :
        ]:
            rows = rows.union(self._load(list(map(self._path, revisions_to_compact))))
        self._commit(
            self._merge(rows), mark, {"batches": [*retained_counts, batch_count]}
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        return self._merge(super().read(partitions))

    def _spans_with(
        self, spans: list[list[int]], number: int, notes: Mapping[str, Any]
    ) -> list[list[int]]:
        return [*spans[: len(notes["batches"]) - 1], [number, number]]


class PartitionedTable(_ParquetTable):
    """A table with dynamic partition overwrite: each write replaces only the affected partitions."""

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        mark: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus any in ``partitions`` even if they get no rows."""
        self._commit(rows, mark, notes, partitions)

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        mark: int,
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Upsert ``changes``, which must match the table schema, rewriting only the affected partitions.

        ``merge_fn`` reduces existing and incoming rows to one row per key. Pass ``partitions`` explicitly
        if a key's existing row can be in a different partition from its update.
        """
        if not self.has_reached(mark):
            affected_partitions = (
                self.partitions_in(changes) if partitions is None else list(partitions)
            )
            self.replace(
                merge_fn(
                    self.read(affected_partitions).unionByName(self._conform(changes))
                ),
                affected_partitions,
                mark,
            )
