"""Test lossless round trips and corruption detection for token files."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from kerbside.llm.documents import read_corpus_table
from kerbside.llm.queries import stored_token_ids
from kerbside.llm.rans import SCALE_BITS, RansCoder, scale_counts
from kerbside.llm.token_files import (
    TokenFileSettings,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import table, tokenize_texts

SMALL_FILES = TokenFileSettings(block_tokens=300, file_tokens=20_000)


def make_tokenized_documents(spark, rows):
    packed = [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in rows]
    return table(spark, packed, "doc_id long, packed binary").selectExpr(
        "doc_id", "packed AS ids"
    )


@pytest.mark.parametrize("count", [1, 2, 63, 64, 65, 20_001])
@pytest.mark.parametrize("distinct", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy(count, distinct):
    ids = (np.random.default_rng(count).zipf(1.2, count) % distinct).astype("<u4")
    counts = np.bincount(ids)
    frequencies = scale_counts(counts)
    assert frequencies.sum() == 2**SCALE_BITS
    states, words = RansCoder(frequencies).encode(ids, lanes=64)
    assert np.array_equal(RansCoder(frequencies).decode(states, words, count), ids)
    assert 32 * len(words) <= 1.01 * -np.log2(counts[ids] / count).sum() + 64


def test_rans_encodes_rare_ids_and_rejects_unseen_ids():
    coder = RansCoder(scale_counts(np.array([10**15, 0, 1])))
    ids = np.array([2, 2, 0, 2] * 50, "<u4")
    assert np.array_equal(coder.decode(*coder.encode(ids, lanes=3), len(ids)), ids)
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(np.array([1]), lanes=1)


@pytest.mark.usefixtures("any_size")
def test_documents_round_trip_in_order_across_files_and_blocks(spark, rng, tmp_path):
    doc_ids = [None, *sorted(rng.sample(range(-(2**60), 2**60), 200))]
    rows = [
        (doc_id, rng.choices(range(70_000), k=rng.randrange(200))) for doc_id in doc_ids
    ]
    rows += [rows[-1], (2**62, []), (2**62 + 1, [5] * 100_000)]
    write_token_files(
        make_tokenized_documents(spark, rng.sample(rows, len(rows))),
        str(tmp_path),
        SMALL_FILES,
    )
    (tmp_path / "blocks" / "left-by-a-lost-task.rans").write_bytes(b"half a block")

    actual = read_token_files(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(rows, starts)
    ]
    assert len(list(tmp_path.glob("blocks/part-*"))) > 3
    last_block_rows = read_token_files(
        spark, str(tmp_path), f"last_doc_id > {2**62}"
    ).collect()
    assert actual[-1] in last_block_rows and len(last_block_rows) < 20


def test_sample_round_trips_and_corrupt_block_fails_checksum(spark, sample, tmp_path):
    rows = read_corpus_table(spark, sample, "documents").orderBy("doc_id").collect()
    expected = tokenize_texts("byte_bpe_50k.json", (row.text for row in rows), 2)
    summary_df = stored_token_ids(spark, sample, str(tmp_path))
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert sorted(row[:3] for row in summary_df.collect()) == [
        row[:3] for row in stored_rows
    ]

    (file,) = tmp_path.glob("blocks/part-*")
    content = bytearray(file.read_bytes())
    assert len(content) < 1.3 * sum(map(len, expected))
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(make_tokenized_documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_tokenized_documents(spark, [(1, [1])]), str(tmp_path))
