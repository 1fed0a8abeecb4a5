"""Tests for loading text files from disk. Lines are synthetic, many deliberately malformed."""

import csv
import gzip
import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from kerbside.errors import UnreadableValueError
from kerbside.functions.parsing import EXPORT, QUOTED_CSV, ExportLayout
from kerbside.jobs.encoding import encode_loaded
from kerbside.jobs.loading import load_files, restore_archive
from kerbside.limits import ROWS_PER_TASK
from kerbside.operators.ingest import split_lines
from kerbside.plans.kmeans import report_stop_files
from kerbside.schema import RECORD_FIELDS, TABLE_SCHEMAS
from kerbside.sources.store import Store
from kerbside.sources.tables import create_local_dataframe
from kerbside.sources.text_files import restore_files
from tests.made_up import (
    HEADER,
    DEFAULT_RECORD,
    export_line,
    make_line_table,
    make_record,
    write_tables,
    write_text,
)

EXPORT_LINE_BODY = export_line(DEFAULT_RECORD, suffix="").removesuffix(";")


def split(spark, lines, layout):
    lines_df = create_local_dataframe(
        spark, [(line,) for line in lines], "line_text string"
    )
    return split_lines(lines_df, layout).collect()


def test_export_lines_are_classified_by_field_count(spark):
    expected = {
        EXPORT_LINE_BODY + "####": (34, None),
        EXPORT_LINE_BODY + ";####": (34, None),
        EXPORT_LINE_BODY + ";;;;;####": (34, None),
        EXPORT_LINE_BODY + ";(39.0, -77.0)####": (35, None),
        EXPORT_LINE_BODY + "; ####": (35, None),
        EXPORT_LINE_BODY + ";x;y####": (36, "too_many_fields"),
        EXPORT_LINE_BODY.removesuffix("P1") + "####": (33, "too_few_fields"),
        EXPORT_LINE_BODY.replace(";", ",") + "####": (1, "too_few_fields"),
        ";;;;####": (0, "too_few_fields"),
        "####": (0, "too_few_fields"),
        "\U0001f697" * 3: (None, "too_short"),
        "": (None, "too_short"),
    }
    rows = split(spark, expected, EXPORT)
    assert {row.line_text: (row.field_count, row.reason) for row in rows} == expected


def test_quoted_fields_match_python_csv_reader(spark):
    rng = random.Random(1)

    def make_random_field() -> str:
        text = "".join(rng.choices('",;\\ a$\U0001f697', k=rng.randrange(4)))
        should_quote = set(text) & set('",') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = [
        ",".join(make_random_field() for _ in range(rng.randint(2, 6)))
        for _ in range(500)
    ]
    lines.append('a,"' + 'long ""text"", ' * 5000 + '"')
    rows = split(spark, lines, QUOTED_CSV)
    assert [row.fields[: row.field_count] for row in rows] == list(csv.reader(lines))


def test_rejects_lines_with_malformed_quotes(spark):
    lines = ['a,"b', 'a,b"', 'a,"b"c', 'a, "b"', '"', 'a,"b""', 'a""b']
    assert {row.reason for row in split(spark, lines, QUOTED_CSV)} == {
        "malformed_quotes"
    }


def test_fields_are_mapped_by_position(store, tmp_path):
    write_text(
        tmp_path / "in" / "a.txt", [HEADER, ";".join(map(str, range(35))) + "####"]
    )
    load_files(store, tmp_path / "in")
    positions = [
        int(text) for text in store.read("records").select(*RECORD_FIELDS).first()
    ]
    assert positions == [1, 2, 4, 5, *range(8, 25), *range(27, 33)]


def test_headers_are_detected_per_file(store, tmp_path):
    input_dir = tmp_path / "in"
    other_header = HEADER.upper()
    write_text(
        input_dir / "a b.txt",
        [HEADER, export_line(make_record(make="A")), HEADER, other_header],
    )
    write_text(
        input_dir / "deep" / "b.csv",
        [other_header, export_line(make_record(make="B"))],
        "\r\n",
    )
    (input_dir / "c.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{export_line(DEFAULT_RECORD)}\n\n".encode())
    )
    (input_dir / "nothing.txt").touch()
    load_files(store, input_dir)
    makes = sorted(row.make for row in store.read("records").collect())
    assert makes == ["A", "B", "MAKE", DEFAULT_RECORD["make"]]
    (rejected,) = store.read("rejected_lines").collect()
    assert (rejected.source_file[-4:], rejected.reason) == ("c.gz", "too_short")
    assert store.note("lines") == {"all": 9, "headers": 4}


def test_header_is_detected_across_input_splits(configure, store, tmp_path):
    lines = [
        export_line(make_record(location=str(n))) if n % 9 else HEADER
        for n in range(400)
    ]
    write_text(tmp_path / "in" / "large.txt", lines)
    configure("spark.sql.files.maxPartitionBytes", 5000)
    load_files(store, tmp_path / "in")
    records = store.read("records").collect()
    assert sorted(int(row.location) for row in records) == [
        n for n in range(400) if n % 9
    ]
    assert len({row.line_id for row in records}) == len(records)


def test_file_with_multiple_splits_is_read_only_once(spark, configure, store, tmp_path):
    def get_bytes_read() -> int:
        filesystem_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in filesystem_stats)

    path = tmp_path / "large.txt"
    write_text(
        path,
        [
            HEADER,
            *[export_line(make_record(description="LONG " * 400))] * 10_000,
            HEADER,
        ],
    )
    configure("spark.sql.files.maxPartitionBytes", path.stat().st_size // 8)
    bytes_before = get_bytes_read()
    load_files(store, path)
    assert 1 <= (get_bytes_read() - bytes_before) / path.stat().st_size < 1.2


def test_line_keys_and_counts_do_not_depend_on_splits_or_volumes(
    spark, configure, tmp_path
):
    body = [
        export_line(make_record(make=str(n))) if n % 9 else HEADER
        for n in range(2, 150)
    ]
    files = {1: [HEADER, *body], 2: ["\ufeff" + HEADER, *body[:60]]}
    data_dir = write_tables(tmp_path, {"stop_lines": make_line_table(files)})

    def load_and_encode() -> tuple:
        store = Store(spark, source=data_dir)
        load_files(store, restore_archive(store))
        encode_loaded(store)
        line_keys_df = store.read("features").select(
            "line_key", "line_no", "report.make"
        )
        return sorted(line_keys_df.collect()), store.note("lines")

    rows, counts = load_and_encode()
    assert all(row.line_no == int(row.make) for row in rows)
    assert len({row.line_key for row in rows}) == len(rows)
    assert counts == {"all": 149 + 61, "headers": 17 + 1}
    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure(ROWS_PER_TASK.setting, 100)
    assert load_and_encode() == (rows, counts)


@pytest.mark.parametrize(
    "line, named",
    [
        ("ab", "'line_no': 4, 'field': None, 'value': 'ab', 'reason': 'short_line'"),
        (
            export_line(make_record(year="20O4")),
            "'line_no': 4, 'field': 'year', 'value': '20O4'",
        ),
    ],
    ids=["short line", "unreadable field"],
)
def test_strict_run_reports_first_failure_and_writes_no_results(
    spark, tmp_path, line, named
):
    lines = [HEADER, export_line(DEFAULT_RECORD), "too;few;fields####", line, ""]
    data_dir = write_tables(tmp_path, {"stop_lines": make_line_table({7: lines})})
    with pytest.raises(UnreadableValueError, match=re.escape(f"'file': '7', {named}")):
        report_stop_files(spark, data_dir, tmp_path / "out", strict=True)
    assert not {"centers", "cluster_report"} & set(
        Store(spark, tmp_path / "out").tables
    )


def test_load_with_custom_layout(store, tmp_path):
    write_text(tmp_path / "in.txt", ["a|b|c", "1|2|3", "4|5", "6"])
    layout = ExportLayout(
        fields=("a", "b", "c"), kept=("b",), delimiter="|", suffix_length=0
    )
    load_files(store, tmp_path / "in.txt", layout)
    assert sorted(row.b for row in store.read("records").collect()) == ["2", "5"]


def test_unusable_records_are_quarantined_with_their_reasons(store, tmp_path):
    invalid_record = make_record(vehicle_type="", year="20O4", make="LOST")
    write_text(
        tmp_path / "in.txt",
        [HEADER, export_line(DEFAULT_RECORD), export_line(invalid_record)],
    )
    load_files(store, tmp_path / "in.txt")
    encode_loaded(store)
    assert store.read("features").select("year", "report.race").collect() == [
        (2008, "BLACK")
    ]
    quarantined_df = store.read("unusable_records").select("reason", "record.make")
    assert quarantined_df.collect() == [
        ("vehicle_type: too_short, year: not_a_number", "LOST")
    ]
    quarantined_ids_df = store.read("unusable_records").select("record.line_id")
    assert quarantined_ids_df.join(store.read("records"), "line_id").select(
        "make"
    ).collect() == [("LOST",)]


def _restore_and_read_files(spark, files, output_dir) -> dict[str, list[str]]:
    lines_df = spark.createDataFrame(
        make_line_table(files), TABLE_SCHEMAS["stop_lines"]
    )
    restore_files(lines_df.repartition(5, xxhash64("line_no")), str(output_dir))
    return {
        str(path.parent.relative_to(output_dir)): path.read_text().splitlines()
        for path in output_dir.rglob("part-*")
    }


@pytest.mark.parametrize(
    "setting, value",
    [
        ("spark.sql.adaptive.enabled", True),
        ("spark.sql.files.maxRecordsPerFile", 7),
        ("spark.sql.maxConcurrentOutputFileWriters", 1),
        ("spark.sql.optimizer.plannedWrite.enabled", False),
    ],
)
def test_restore_preserves_line_content_and_order(
    spark, tmp_path, configure, setting, value
):
    configure(setting, value)
    files = {1: [f"line {n}" for n in range(300)], 2: ["", "only", ""]}
    assert _restore_and_read_files(spark, files, tmp_path / "files") == {
        f"file_id={file_id}/volume=0": lines for file_id, lines in files.items()
    }


@pytest.mark.usefixtures("tight_limits")
def test_restore_splits_large_file_into_volumes_with_headers(spark, tmp_path):
    body = [f"line {n:03}" for n in range(100)]
    volumes = _restore_and_read_files(
        spark, {1: ["header", *body]}, tmp_path / "files"
    ).values()
    assert len(volumes) > 5
    assert {lines[0] for lines in volumes} == {"header"}
    assert sorted(line for lines in volumes for line in lines[1:]) == body
