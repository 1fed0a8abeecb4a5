"""Process Arrow batches of text on executors in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text per slice. A single longer text is never split.
_SLICE_BYTES = 2 * 1024**2

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Both the JVM and Python hold several batches off-heap, each up to 64 MB by default.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 2 * _SLICE_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into consecutive row ranges of roughly ``_SLICE_BYTES`` each."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(byte_lengths)[:-1] // _SLICE_BYTES))
        + 1
    )
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF, treating nulls as empty strings."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice].fill_null(""))
        # Release unused memory because the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference.
    return map_slices.asNondeterministic()(text)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat numeric view of string or binary values, along with the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat numeric array into one binary value per row. The inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(offsets * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
    encoded = flat_words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix integers into 64-bit hashes using the SplitMix64 generator's constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = unpack(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(positions * 256 + data))]
    )
    return splitmix64(np.diff(prefix_sums[offsets]) + np.uint64(seed))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each ``size``-word shingle of one text. A shorter text yields a single shingle."""
    size = max(1, min(size, len(word_hashes)))
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = (
            hashes * np.uint64(0xBF58476D1CE4E5B9)
            + word_hashes[offset : offset + num_shingles]
        )
    return hashes
