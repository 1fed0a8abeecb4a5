"""Read and write web archives as ZIP packages in the WACZ layout.

A package stores WARC files without ZIP compression under ``archive/`` and their CDXJ indexes under
``indexes/``. The reader does not extract packages. It locates members through the ZIP directory,
parses the indexes into a table of byte ranges, and repartitions those ranges so that many tasks can
read one large package in parallel. A corrupt package or record raises an error.

Every page is written as a record, including duplicates. Null ``html`` becomes an empty payload and
a missing URL becomes ``about:blank``. A page with a null id is written as a revisit if a page with
an id has the same payload. Empty input produces no packages. Only the ``page_id``, ``url`` and
``html`` columns are read.
"""

import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, nullif
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm import warc_records, zip_directory
from kerbside.llm.batches import limit_arrow_batch_size, iter_slices
from kerbside.llm.documents import text_or_empty
from kerbside.llm.skew import attach, repartition_for_parallelism
from kerbside.llm.task_files import (
    attempt_file_name,
    create,
    open_random_access,
    read_range,
)
from kerbside.operators.lookup import join_lookup
from kerbside.sources.scratch import materialize, scratch_scope

_ARCHIVE_NAME = "data.warc.gz"
# Records that start within the same chunk of this size are fetched in a single range read.
_READ_CHUNK_BYTES = 2 * 1024**2
_RANGE_BATCH_SIZE = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication and size settings for WACZ packages.

    Payloads of at least ``revisit_from_bytes`` are deduplicated, keeping the copy with the smallest
    ``page_id``. The writer rolls over to a new package at ``package_bytes`` or ``package_records``.
    Pages have no capture timestamp, so all records use ``date``.
    """

    revisit_from_bytes: int = 0
    package_bytes: int = 1024**3
    package_records: int = 100_000
    date: str = "1970-01-01T00:00:00Z"


def write_packages(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write pages to a new folder as WACZ packages, listed in a ``manifest`` Parquet table."""
    limit_arrow_batch_size(pages.sparkSession)
    payload = text_or_empty("html").cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload"))
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    dedup_key = expr(
        f"if(length(payload) >= {settings.revisit_from_bytes}, unhex(sha2(payload, 256)), NULL)"
    )
    with scratch_scope(pages.sparkSession):
        duplicates = materialize(
            captures.groupBy(dedup_key.alias("identity"))
            .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1 AND identity IS NOT NULL")
        )
        with_original = join_lookup(
            captures, dedup_key, duplicates, "original", "page_id"
        )
        with_original = with_original.withColumn(
            "original", nullif("original", "page_id")
        )
        write = partial(_write_packages, f"{folder}/packages", settings)
        with_original.mapInArrow(write, "name string, records long").write.parquet(
            f"{folder}/manifest"
        )


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths that ``write_packages`` committed to a folder's manifest."""
    path = concat(lit(f"{folder}/packages/"), "name")
    return spark.read.parquet(f"{folder}/manifest").select(path.alias("package"))


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``package`` paths in a folder written by external tools."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    return reader.load(folder, recursiveFileLookup=True).select(
        col("path").alias("package")
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record. ``payload`` is null for revisit records."""
    paths = repartition_for_parallelism(packages.select("package"), "package")
    ranges = paths.mapInArrow(_locate_records, "package string, offset long, size long")
    chunked = ranges.withColumn("stretch", expr(f"offset div {_READ_CHUNK_BYTES}"))
    partitioned = repartition_for_parallelism(
        chunked, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return partitioned.mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, column: str = "payload") -> DataFrame:
    """Fill each revisit's ``column`` from the referenced response, or with null if it is missing.

    Only revisits and the responses they reference are joined.
    """
    staged = materialize(records).frame
    is_revisit = col("record_type") == "revisit"
    revisits = staged.where(is_revisit).drop(column)
    non_revisits = staged.where(~is_revisit)
    referenced_ids = materialize(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    originals = non_revisits.join(
        referenced_ids.for_join(), "record_id", "left_semi"
    ).select("record_id", column)
    originals = materialize(originals.dropDuplicates(["record_id"]))
    return non_revisits.unionByName(
        attach(revisits, "refers_to_record", originals, column)
    )


def _write_packages(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    for first_page in pages:
        file_name = attempt_file_name(TaskContext.get().partitionId(), ".wacz")
        index_lines = []
        with create(f"{folder}/{file_name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            records = _fill_archive(chain([first_page], pages), index_lines, settings)
            resources = [
                _add_member(package, f"archive/{_ARCHIVE_NAME}", records),
                _add_member(
                    package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
                ),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(package, "datapackage.json", [json.dumps(metadata).encode()])
        yield pa.record_batch({"name": [file_name], "records": [len(index_lines)]})


def _fill_archive(
    pages: Iterator[dict], index_lines: list[str], settings: ArchiveSettings
) -> Iterator[bytes]:
    """Yield WARC records until the package is full, appending CDXJ entries to ``index_lines``."""
    offset = 0
    for page in pages:
        uri = warc_records.target_uri(page["url"])
        digest = warc_records.sha1_base32(page["payload"])
        record = warc_records.build_record(
            page["page_id"],
            uri,
            settings.date,
            page["payload"],
            digest,
            page["original"],
        )
        mime = "text/html" if page["original"] is None else "warc/revisit"
        location = {"filename": _ARCHIVE_NAME, "offset": offset, "length": len(record)}
        index_lines.append(
            warc_records.index_line(
                uri,
                settings.date,
                mime=mime,
                status=200,
                digest=f"sha1:{digest}",
                **location,
            )
        )
        yield record
        offset += len(record)
        if (
            offset >= settings.package_bytes
            or len(index_lines) >= settings.package_records
        ):
            return


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _locate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["package"].to_pylist() for batch in batches):
        with open_random_access(path) as file:
            for ranges in batched(_record_ranges(path, file), _RANGE_BATCH_SIZE):
                offsets, sizes = map(list, zip(*ranges, strict=True))
                yield pa.record_batch(
                    {"package": [path] * len(ranges), "offset": offsets, "size": sizes}
                )


def _record_ranges(path: str, file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the ``(offset, size)`` byte range of each indexed record within the package."""
    members = list(zip_directory.list_members(file))
    archive_offsets = {
        member.name.removeprefix("archive/"): zip_directory.get_data_offset(
            file, member
        )
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError(f"{path} has no index")
    for index in indexes:
        chunks = zip_directory.stream_member(file, index)
        for archive, offset, size in warc_records.parse_index(
            chunks, index.name.endswith(".gz")
        ):
            if archive not in archive_offsets:
                raise ValueError(
                    f"{path} lacks an uncompressed member archive/{archive}"
                )
            yield archive_offsets[archive] + offset, size


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (path, _), chunk_ranges in groupby(ranges, itemgetter("package", "stretch")):
        bounds = [(row["offset"], row["offset"] + row["size"]) for row in chunk_ranges]
        read_start, read_end = bounds[0][0], max(end for _, end in bounds)
        with open_random_access(path) as file:
            data = read_range(file, read_start, read_end - read_start)
        records = [
            warc_records.parse_record(data[start - read_start : end - read_start])
            for start, end in bounds
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
