"""Read and write token ids as entropy-coded binary files, sorted by ascending ``doc_id``.

A dataset is a folder with three parts:

* ``frequencies``: a Parquet table of each token id's corpus-wide count and scaled frequency,
  shared by all blocks.
* ``blocks``: files of independently decodable blocks. A block contains a header, document ids and
  lengths, rANS lane states, encoded words, and a CRC-32 of all of these. Numbers are little-endian.
* ``checkpoints``: a Parquet index of each block's file, byte range, ``doc_id`` range and global
  token offset. It is written last, and only the blocks it lists are considered committed.

All rows are stored, including duplicates. Null ``doc_id`` values sort first, and ties are broken by
a checksum of the tokens. Empty input produces an empty dataset. A corrupt block raises an error.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from kerbside.llm.batches import lengths_to_offsets, pack, iter_slices, unpack
from kerbside.llm.rans import SCALE_BITS, RansCoder, scale_counts
from kerbside.llm.skew import repartition_for_parallelism
from kerbside.llm.task_files import (
    attempt_file_name,
    create,
    open_random_access,
    read_range,
)
from kerbside.llm.tokenizing import get_id_dtype
from kerbside.operators.ranking import with_position
from kerbside.sources.scratch import materialize, scratch_scope
from kerbside.sources.tables import collect_model, create_local_dataframe

_MAGIC = b"RANS\x00\x00\x00\x01"
# Magic bytes; document, lane and word counts; CRC-32 of the decoded token ids.
_HEADER_FORMAT = "<8sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_CHECKSUM_BYTES = 4
# Target tokens per lane, to amortize the eight bytes of state stored for each lane.
_LANE_TOKENS = 1024
_WRITTEN_BLOCK_SCHEMA = """file_no int, file string, offset long, size long, n_documents long,
    n_tokens long, first_doc_id long, last_doc_id long"""


@dataclass(frozen=True)
class TokenFileSettings:
    """Target block and file sizes. A block ends with the document that reaches ``block_tokens``."""

    block_tokens: int = 1 << 20
    file_tokens: int = 1 << 24


def write_token_files(
    tokenized: DataFrame, folder: str, settings: TokenFileSettings = TokenFileSettings()
) -> None:
    """Write ``(doc_id, ids)`` as a new dataset. Fails if the dataset already exists."""
    spark = tokenized.sparkSession
    dtype = get_id_dtype(tokenized)
    with scratch_scope(spark):
        staged = materialize(
            tokenized.select(col("doc_id").cast("long"), "ids"), codec="zstd"
        )
        frequencies = _write_frequencies(staged.frame, dtype, f"{folder}/frequencies")
        n_files = max(1, math.ceil(staged.size / dtype.itemsize / settings.file_tokens))
        sort_keys = col("doc_id"), crc32("ids")
        sorted_df = staged.frame.repartitionByRange(
            n_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        write = partial(
            _write_file, f"{folder}/blocks", frequencies, dtype, settings.block_tokens
        )
        blocks = materialize(
            sorted_df.mapInArrow(write, _WRITTEN_BLOCK_SCHEMA).withColumn("all", lit(0))
        )
        block_order = [col("file_no"), col("offset")]
        checkpoints = with_position(
            blocks, "all", block_order, "first_token", col("n_tokens")
        )
        checkpoints.drop("all").write.parquet(f"{folder}/checkpoints")


def read_token_files(
    spark: SparkSession, folder: str, block_filter: str = "true"
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Token ids are returned as 32-bit integers. ``block_filter`` is a SQL predicate on the
    checkpoints table; blocks that do not match are not read.
    """
    frequencies_df = spark.read.parquet(f"{folder}/frequencies").select(
        "id", "frequency"
    )
    read = partial(_read_blocks, f"{folder}/blocks", _to_dense_array(frequencies_df))
    checkpoints = spark.read.parquet(f"{folder}/checkpoints").where(block_filter)
    blocks = repartition_for_parallelism(
        checkpoints.select("file", "offset", "size", "first_token"), "file", "offset"
    )
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect ``(id, value)`` rows into a dense array indexed by id."""
    rows = np.array(
        collect_model(df, 1 << SCALE_BITS, "distinct ids"), np.int64
    ).reshape(-1, 2)
    values = np.zeros(rows[:, 0].max(initial=0) + 1, dtype=np.int64)
    values[rows[:, 0]] = rows[:, 1]
    return values


def _write_frequencies(tokenized: DataFrame, dtype: np.dtype, path: str) -> np.ndarray:
    partial_counts = tokenized.select("ids").mapInArrow(
        partial(_count_ids, dtype), "id long, count long"
    )
    counts = _to_dense_array(partial_counts.groupBy("id").sum("count"))
    frequencies = scale_counts(counts)
    rows = np.column_stack([np.arange(len(counts)), counts, frequencies])[
        counts > 0
    ].tolist()
    frequencies_df = create_local_dataframe(
        tokenized.sparkSession, rows, "id long, count long, frequency long"
    )
    frequencies_df.coalesce(1).write.parquet(path)
    return frequencies


def _count_ids(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            new_counts = np.bincount(
                unpack(batch["ids"][row_slice], dtype)[0], minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
    ids = np.flatnonzero(counts)
    yield pa.record_batch([ids, counts[ids]], ["id", "count"])


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents into blocks of about ``block_bytes`` bytes of token ids."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _write_file(
    folder: str,
    frequencies: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = _rebatch_into_blocks(batches, block_tokens * dtype.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    coder = RansCoder(frequencies)
    partition_id = TaskContext.get().partitionId()
    file_name = attempt_file_name(partition_id, ".rans")
    with create(f"{folder}/{file_name}") as file:
        for block in chain([first_block], blocks):
            ids, offsets = unpack(block["ids"], dtype)
            yield pa.record_batch(
                {
                    "file_no": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    "offset": [file.tell()],
                    "size": [
                        file.write(_encode_block(coder, block["doc_id"], ids, offsets))
                    ],
                    "n_documents": [len(block)],
                    "n_tokens": [len(ids)],
                    "first_doc_id": block["doc_id"][:1],
                    "last_doc_id": block["doc_id"][-1:],
                }
            )


def _encode_block(
    coder: RansCoder, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = doc_ids.fill_null(0), np.diff(offsets)
    documents["has_id"] = doc_ids.is_valid()
    states, words = coder.encode(ids, lanes=len(ids) // _LANE_TOKENS + 1)
    ids_checksum = zlib.crc32(ids.astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(documents), len(states), len(words), ids_checksum
    )
    body = b"".join([header, documents.tobytes(), states.tobytes(), words.tobytes()])
    return body + zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _decode_block(coder: RansCoder, block: bytes) -> tuple[np.ndarray, np.ndarray]:
    body = block[:-_CHECKSUM_BYTES]
    checksum = block[-_CHECKSUM_BYTES:]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        checksum, "little"
    ):
        raise ValueError("a block of token ids fails its checksum")
    _, n_documents, n_lanes, n_words, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
    states = np.frombuffer(body, "<u8", n_lanes, _HEADER_BYTES + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", n_words, _HEADER_BYTES + documents.nbytes + states.nbytes
    )
    ids = coder.decode(states, words, int(documents["n_tokens"].sum()))
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("decoded token ids fail their checksum")
    return documents, ids


def _read_blocks(
    folder: str, frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_random_access(f"{folder}/{block['file']}") as file:
            documents, ids = _decode_block(
                coder, read_range(file, block["offset"], block["size"])
            )
        offsets = lengths_to_offsets(documents["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": block["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(ids, offsets),
            }
        )
