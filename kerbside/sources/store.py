"""A table store with atomic multi-table commits.

Each table segment is written to a new Parquet folder. A versioned manifest, written afterwards,
lists the folders that make up each table. An interrupted run leaves only orphan folders that no
manifest references, so readers never see them. Nothing is overwritten or deleted.
"""

import hashlib
import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from kerbside.errors import KerbsideError, StoreConflictError
from kerbside.functions.sql_text import identifier, string_literal
from kerbside.sources.buckets import BucketSpec
from kerbside.sources.filesystem import Folder, compute_listing_digest, unique_name
from kerbside.sources.scratch import new_scratch_path, scratch_scope
from kerbside.sources.sizing import Measured, size_metrics
from kerbside.sources.tables import create_local_dataframe, read_table, table_path

_log = logging.getLogger(__name__)

# An append compacts a table's small segments once their count exceeds this threshold.
MAX_SMALL_SEGMENTS = 32
SMALL_SEGMENT_BYTES = 1024**3

_SHOWN_ARGUMENT_CHARS = 200


class Segment(NamedTuple):
    """One Parquet folder of a table. Its path is relative to the store root."""

    folder: str
    rows: int
    size: int
    buckets: BucketSpec | None = None


class Store:
    """Named tables and JSON metadata (notes) in one folder, written by one application at a time.

    If no folder is given, the store uses scratch space. If ``source`` is given, opening a store
    built from a different source raises an error, so outputs aren't attributed to the wrong input.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store")
        )
        self._manifests = Folder(spark, f"{self.folder}/_manifests")
        self._lock = threading.Lock()
        self._resumable = bool(folder)
        source = source and str(source).rstrip("/")
        latest_file = self._manifests.last_name("*.json")
        empty_manifest = {"version": 0, "tables": {}, "notes": {"source": source}}
        self._manifest = (
            self._manifests.read_json(latest_file) if latest_file else empty_manifest
        )
        if source and self.note("source") != source:
            raise StoreConflictError(
                f"{self.folder} wasn't filled from {source}; choose another output folder"
            )

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def segments(self, table: str) -> list[Segment]:
        """Return a table's segments, or an empty list if the table doesn't exist."""
        entry = self._manifest["tables"].get(table, {"segments": []})
        segments = (Segment(*fields) for fields in entry["segments"])
        return [
            seg._replace(buckets=seg.buckets and BucketSpec(*seg.buckets))
            for seg in segments
        ]

    def measured(self, table: str) -> Measured:
        """Read the latest committed version of a table, with the size recorded at write time."""
        if table not in self.tables:
            raise KerbsideError(
                f"{self.folder} holds no table {table!r}, only {self.tables}"
            )
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        return self.read_segments(self.segments(table), schema)

    def read(self, table: str) -> DataFrame:
        return self.measured(table).frame

    def read_segments(
        self, segments: Sequence[Segment], schema: StructType
    ) -> Measured:
        paths = [self.path(segment.folder) for segment in segments if segment.rows]
        if not paths:
            return Measured(create_local_dataframe(self.spark, [], schema), 0, 0)
        return Measured(
            self.spark.read.schema(schema).parquet(*paths),
            sum(segment.rows for segment in segments),
            sum(segment.size for segment in segments),
        )

    def read_for_join(self, table: str) -> list[DataFrame]:
        """Read a table as separate DataFrames, so each bucketed segment joins without a shuffle."""
        schema = self.read(table).schema
        segments = self.segments(table)
        unbucketed = [segment for segment in segments if not segment.buckets]
        dfs = [
            segment.buckets.read(self.spark, self.path(segment.folder), schema)
            for segment in segments
            if segment.buckets
        ]
        return (
            [*dfs, self.read_segments(unbucketed, schema).frame]
            if unbucketed or not dfs
            else dfs
        )

    def pin_input(self, path: str) -> None:
        """Record a digest of the files under ``path``; raise if an earlier run's digest differs."""
        if not self._resumable:
            return
        key = f"input/{path}"
        digest = compute_listing_digest(self.spark, path)
        if self.note(key, digest) != digest:
            raise StoreConflictError(
                f"{path} has changed since {self.folder} was filled; choose another output folder"
            )
        if not self.note(key):
            with self.commit() as commit:
                commit.note(key, digest)

    def read_source(self, table: str) -> DataFrame:
        """Read a source table, checking that it is unchanged as completed stages depend on it."""
        self.pin_input(table_path(self.note("source"), table))
        return read_table(self.spark, self.note("source"), table)

    def path(self, folder: str) -> str:
        return f"{self.folder}/{folder}"

    def note(self, key: str, default: Any = None) -> Any:
        return self._manifest["notes"].get(key, default)

    def attachment(self, name: str) -> str | None:
        """Return the path of the artifact last committed under ``name`` with ``Commit.attach``."""
        folder = self.note(f"attachment/{name}")
        return self.path(folder) if folder else None

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and commit them atomically if the block exits without an error."""
        changes = Commit(self)
        yield changes
        with self._lock:
            manifest = {
                "version": self._manifest["version"] + 1,
                "tables": self._manifest["tables"] | changes.tables,
                "notes": self._manifest["notes"] | changes.notes,
            }
            try:
                self._manifests.create_json(
                    f"{manifest['version']:010d}.json", manifest
                )
            except FileExistsError as error:
                raise StoreConflictError(
                    f"another writer has changed {self.folder}"
                ) from error
            self._manifest = manifest

    def write(self, table: str, frame: DataFrame) -> Measured:
        """Overwrite a table in a single commit and read it back."""
        with self.commit() as commit:
            return commit.write(table, frame)

    def declare(
        self, stage: str, schemas: Mapping[str, str], *stage_args: object
    ) -> None:
        """Create empty tables from DDL schemas as an idempotent stage (see ``once``)."""

        def create_tables(commit: Commit) -> None:
            for table, schema in schemas.items():
                commit.create(table, StructType.fromDDL(schema))

        self.once(stage, create_tables, *stage_args)

    def once(
        self, stage: str, action: Callable[["Commit"], object], *stage_args: object
    ) -> None:
        """Run a stage in a single commit, unless this or an earlier run has completed it.

        ``stage_args`` are the values the outputs depend on. Resuming with different values raises
        an error to avoid reusing stale outputs. Scratch tables are deleted when the stage ends.
        """
        key = f"finished/{stage}"
        signature = _format_signature(stage_args)
        if self.note(key, signature) != signature:
            raise StoreConflictError(
                f"stage {stage!r} in {self.folder} was run with {self.note(key)}, "
                f"not {signature}; choose another output folder"
            )
        if self.note(key):
            _log.info("stage %r is already finished", stage)
            return
        _log.info("running stage %r", stage)
        with scratch_scope(self.spark), self.commit() as commit:
            action(commit)
            commit.note(key, signature)


class Commit:
    """Staged changes to a store, written but not yet visible to readers."""

    def __init__(self, store: Store):
        self.store = store
        self.tables: dict[str, dict] = {}
        self.notes: dict[str, Any] = {}

    def note(self, key: str, value: Any) -> None:
        self.notes[key] = json.loads(json.dumps(value))

    def attach(self, name: str) -> str:
        """Register and return a new path for a non-table artifact, such as a saved model."""
        folder = _new_segment_path(name)
        self.note(f"attachment/{name}", folder)
        return self.store.path(folder)

    def write(
        self, table: str, frame: DataFrame, buckets: BucketSpec | None = None
    ) -> Measured:
        """Overwrite a table and read it back."""
        segment = self._write_segment(table, frame, buckets)
        self._set(table, frame.schema, [segment])
        return self.store.read_segments([segment], frame.schema)

    def create(self, table: str, schema: StructType) -> None:
        self._set(table, schema, [])

    def clear(self, table: str) -> None:
        self.create(table, self.store.read(table).schema)

    def append(
        self, table: str, frame: DataFrame, buckets: BucketSpec | None = None
    ) -> Measured:
        """Append rows to a table, creating it if needed, and read back the appended rows."""
        segment = self._write_segment(table, frame, buckets)
        self.extend(table, frame.schema, segment)
        return self.store.read_segments([segment], frame.schema)

    def append_routed(
        self,
        frame: DataFrame,
        route_col: Column,
        table_cols: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``route_col``, in a single pass.

        ``table_cols`` maps each target table to its columns.
        """
        for table, (schema, segment) in self.write_routed(
            frame, route_col, table_cols
        ).items():
            self.extend(table, schema, segment)

    def write_routed(
        self,
        frame: DataFrame,
        route_col: Column,
        table_cols: Mapping[str, Sequence[str]],
    ) -> dict[str, tuple[StructType, Segment]]:
        """Like ``append_routed``, but the caller must register the segments with ``extend``."""
        schemas = {
            table: StructType([frame.schema[name] for name in col_names])
            for table, col_names in table_cols.items()
        }
        predicates = {
            table: f"output = {string_literal(table)}" for table in table_cols
        }
        select_exprs = []
        for name in frame.columns:
            condition = " OR ".join(
                predicates[t] for t in table_cols if name in table_cols[t]
            )
            if condition:
                select_exprs.append(
                    f"if({condition}, {identifier(name)}, NULL) AS {identifier(name)}"
                )

        folder = _new_segment_path("_and_".join(table_cols))
        observation = Observation()
        metrics = (
            size_metrics(table, schemas[table], predicates[table])
            for table in table_cols
        )
        routed_df = frame.withColumn("output", route_col).selectExpr(
            "output", *select_exprs
        )
        writer = routed_df.observe(observation, *metrics).write.partitionBy("output")
        writer.parquet(self.store.path(folder))
        return {
            table: (schemas[table], Segment(f"{folder}/output={table}", *stats))
            for table, stats in observation.get.items()
        }

    def _write_segment(
        self, table: str, frame: DataFrame, buckets: BucketSpec | None
    ) -> Segment:
        folder = _new_segment_path(table)
        observation = Observation()
        frame = buckets.deal(frame) if buckets else frame
        observed_df = frame.observe(observation, size_metrics("table", frame.schema))
        if buckets:
            buckets.write(observed_df, self.store.path(folder))
        else:
            observed_df.write.parquet(self.store.path(folder))
        return Segment(folder, *observation.get["table"], buckets)

    def extend(self, table: str, schema: StructType, segment: Segment) -> None:
        """Add a written segment to a table, creating or compacting the table as needed."""
        staged = self.tables.get(table)
        segments = [
            *(staged["segments"] if staged else self.store.segments(table)),
            segment,
        ]
        small_segments = [seg for seg in segments if seg.size < SMALL_SEGMENT_BYTES]
        if len(small_segments) > MAX_SMALL_SEGMENTS:
            combined_df = self.store.read_segments(small_segments, schema).frame
            compacted_segment = self._write_segment(table, combined_df, segment.buckets)
            segments = [
                *(seg for seg in segments if seg not in small_segments),
                compacted_segment,
            ]
        self._set(table, schema, segments)

    def combine(self, table: str, source_tables: Sequence[str]) -> None:
        """Define a table as the union of same-schema tables in this commit. No data is copied."""
        entries = [self.tables[source_table] for source_table in source_tables]
        segments = [segment for entry in entries for segment in entry["segments"]]
        self._set(table, StructType.fromJson(entries[0]["schema"]), segments)

    def _set(self, table: str, schema: StructType, segments: Sequence[Segment]) -> None:
        non_empty_segments = [segment for segment in segments if segment.rows]
        self.tables[table] = {
            "schema": schema.jsonValue(),
            "segments": non_empty_segments,
        }


def _format_signature(stage_args: tuple) -> str:
    """Return a readable prefix and a digest of the full arguments, which may include a model."""
    text = repr(stage_args)
    return f"{text[:_SHOWN_ARGUMENT_CHARS]} [{hashlib.sha256(text.encode()).hexdigest()[:16]}]"


def _new_segment_path(name: str) -> str:
    return f"{name}/{unique_name('write')}"
