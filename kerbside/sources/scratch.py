"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage: after an executor failure, Spark re-reads a few files
instead of recomputing the table from the raw input.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbside.errors import KerbsideError
from kerbside.sources.filesystem import TemporaryFolder, unique_name
from kerbside.sources.sizing import Measured, size_metrics

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise KerbsideError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    parent = get_checkpoint_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent)
    return _application_folders[parent]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing scratch scope or the application ends."""
    return f"{_get_current_folder(spark).path}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, rows_per_file: int = 0, codec: str = "snappy"
) -> Measured:
    """Write a DataFrame to scratch and read it back, with size metrics observed during the write.

    Use ``rows_per_file`` to increase parallelism for a small table that is expensive to process.
    """
    path = new_scratch_path(df.sparkSession, "table")
    return _write(df, path, maxRecordsPerFile=rows_per_file, compression=codec)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> Measured:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(build_fn(), path)


def _write(df: DataFrame, path: str, **options) -> Measured:
    observation = Observation()
    observed_df = df.observe(observation, size_metrics("table", df.schema))
    observed_df.write.options(**options).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return Measured(materialized_df, *observation.get["table"])
