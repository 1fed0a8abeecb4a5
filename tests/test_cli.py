"""Test the CLI commands on a small synthetic dataset."""

import pytest

from kerbside.cli import main
from kerbside.schema import FILE_FIELDS
from kerbside.sources.store import Store
from tests import made_up

RECORDS = [
    made_up.make_record(year=str(year), gender="MF"[year > 1990])
    for year in range(1950, 2010)
]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path) -> list[str]:
    lines = [made_up.HEADER, *map(made_up.export_line, RECORDS), "cut"]
    made_up.write_text(tmp_path / "in" / "stops.txt", lines)
    return [str(tmp_path / "in"), str(tmp_path / "out")]


@pytest.mark.parametrize(
    "command, table, rows",
    [
        (["audit"], "file_audit", 1),
        (["watch"], "records", 60),
        (["index"], "indexed_records", 60),
        (["cluster", "--clusters", "3"], "centers", 3),
        (["classify", "--task", "gender", "--trees", "5"], "gender_success_rate", 1),
        (["analyze"], "success_rates", 2),
    ],
    ids=["audit", "watch", "index", "cluster", "classify", "analyze"],
)
def test_command_writes_expected_row_count(spark, folders, command, table, rows):
    main([*command, *folders])
    assert Store(spark, folders[1]).read(table).count() == rows


def test_load_and_show_csv_file(tmp_path, capsys):
    lines = [",".join(FILE_FIELDS), *map(made_up.csv_line, RECORDS)]
    made_up.write_text(tmp_path / "stops.csv", lines)
    main(
        ["load", "--format", "csv", str(tmp_path / "stops.csv"), str(tmp_path / "out")]
    )
    main(["show", str(tmp_path / "out"), "records", "--rows", "2"])
    assert capsys.readouterr().out.count("UNLIT REAR LAMP") == 2


def test_lists_cluster_members_from_report(folders, capsys):
    main(["cluster", "--report", *folders])
    row_counts = []
    for command in (["members"], ["show", "--where", "cluster_id = 0"]):
        capsys.readouterr()
        main(
            [
                *command,
                "--rows",
                "99",
                folders[1],
                *["cluster_report"] * (command[0] == "show"),
            ]
        )
        row_counts.append(capsys.readouterr().out.count("VENILRA"))
    assert sum(row_counts) == len(RECORDS) and min(row_counts) > 0


def test_score_with_stored_models(spark, awkward, folders):
    main(["score", "--models", awkward, *folders])
    assert Store(spark, folders[1]).read("scored_records").dropna().count() == len(
        RECORDS
    )


def test_strict_mode_fails_on_short_line(folders):
    with pytest.raises(SystemExit, match="'line_no': 62.*short_line"):
        main(["analyze", "--strict", *folders])


def test_query_writes_results_with_output_option(spark, awkward, tmp_path):
    for name in ("cluster_sizes", "dictionary_fit"):
        main(["query", name, awkward, "--output", str(tmp_path)])
    assert Store(spark, tmp_path).tables == ["cluster_sizes", "dictionaries"]


def test_rejects_output_folder_reuse_with_different_input(folders):
    main(["load", *folders])
    for command in (["load", "--suffix-length", "0"], ["watch"]):
        with pytest.raises(SystemExit, match="choose another output folder"):
            main([*command, *folders])
