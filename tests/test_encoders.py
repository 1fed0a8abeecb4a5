"""Tests for field encoders against explicit codes. Inputs are synthetic, many deliberately malformed."""

from datetime import date

import pytest

from kerbside.errors import UnreadableValueError
from kerbside.functions.encoders import (
    DayPartEncoder,
    LookupEncoder,
    YearRangeEncoder,
    out_of_state,
)
from kerbside.functions.labels import class_name, binary_label
from kerbside.functions.parsing import us_date
from kerbside.functions.vectors import vector
from kerbside.operators.encode import encode, encode_usable_records
from kerbside.operators.features import build_labeled_examples
from kerbside.plans.encoding import encoding_failures
from kerbside.presets import CODEBOOK, FEATURE_SETS, GENDER_TASK
from kerbside.schema import TABLE_SCHEMAS
from kerbside.sources.store import Store
from kerbside.sources.tables import create_local_dataframe
from tests import made_up

CAR_EMOJI = "\U0001f697"

TEXTS_BY_CODE = {
    "time_of_stop": {
        0: ["00:00:00", "05:59:59", "+5:00", "-0"],
        1: ["06:00:00", "11:59:59"],
        2: ["12:00:00", "17:11:00", "18:00:00", "23:59:59"],
        -1: ["24:00:00", "99", "-1:00"],
        None: ["7:05:00", " 7:05", "7", "--", "٠٧:05", "", None],
    },
    "vehicle_type": {
        0: ["00"],
        2: ["02 - Car"],
        20: ["2008"],
        29: ["29 - X"],
        -1: ["30 - X", "MD", " 2", "X\n", CAR_EMOJI * 2],
        None: ["2 - X", "2٣", "X", "1", CAR_EMOJI, "", None],
    },
    "year": {
        1940: ["1940"],
        2008: ["2008"],
        2017: ["2017"],
        2001: [
            "2001",
            "1939",
            "2018",
            "3503",
            "98",
            "20080",
            "2008\n",
            "19X5\n",
            "abcd",
            "",
            None,
        ],
        None: ["19X5", "199 ", "199\n", "200" + CAR_EMOJI],
    },
    "race": {
        0: ["WHITE"],
        1: ["ASIAN"],
        2: ["BLACK"],
        3: ["OTHER"],
        4: ["No"],
        5: ["NATIVE AMERICAN"],
        6: ["HISPANIC"],
        -1: ["white", "", None],
    },
    "gender": {0: ["M"], 1: ["F"], -1: ["U", "", None]},
    "violation_type": {0: ["Citation"], 1: ["Warning"], -1: ["Other", "", None]},
    "belts": {0: ["No"], 1: ["Yes"], -1: ["yes", "Yes ", "", None]},
}


def evaluate_expression(spark, expression, texts) -> list:
    result_df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(expression)
    return [value for (value,) in result_df.collect()]


def create_stops_df(spark, *row_overrides: dict):
    rows = [
        made_up.make_record(row_id=row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["stops"])


@pytest.mark.parametrize("field", TEXTS_BY_CODE)
def test_encoder_returns_expected_codes(spark, field):
    expected = {
        text: code for code, texts in TEXTS_BY_CODE[field].items() for text in texts
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, CODEBOOK[field].code("text"), expected),
            )
        )
        == expected
    )


def test_out_of_state(spark):
    texts = ["MD", "QK", "md", "  ", CAR_EMOJI * 2, "MD ", " ", CAR_EMOJI, None]
    assert evaluate_expression(spark, out_of_state("text", "MD"), texts) == [
        0,
        1,
        1,
        1,
        1,
        -1,
        -1,
        -1,
        -1,
    ]


def test_us_date_requires_exact_format_and_valid_date(spark):
    valid_dates = {"02/29/2016": date(2016, 2, 29), "01/01/0001": date(1, 1, 1)}
    invalid_dates = [
        "02/29/2015",
        "01/01/0000",
        "2/28/2016",
        "02/28/2016\n",
        "2016-02-28",
        "",
        None,
    ]
    expected = [*valid_dates.values(), *[None] * len(invalid_dates)]
    assert (
        evaluate_expression(spark, us_date("text"), [*valid_dates, *invalid_dates])
        == expected
    )


def test_encode_with_custom_codebook(spark):
    codebook = {
        "opened at": DayPartEncoder({range(0, 12): 0, range(18, 24): 3}),
        "built": YearRangeEncoder(first=1990, last=2030, fill=0),
        "owner": LookupEncoder({"o'neil \\ sons": 7, "": 8}),
    }
    shops_df = create_local_dataframe(
        spark,
        [("19:00", "2024", "o'neil \\ sons"), ("13:00", "1989", None)],
        "`opened at` string, built string, owner string",
    )
    assert encode(shops_df, codebook=codebook).collect() == [(3, 2024, 7), (-1, 0, 8)]


def test_feature_order(spark):
    overrides = {
        "time_of_stop": "07:00",
        "vehicle_type": "28",
        "race": "HISPANIC",
        "gender": "F",
        "violation_type": "?",
        "accident": "Yes",
        "personal_injury": "Yes",
        "property_damage": "?",
        "work_zone": "Yes",
    }
    vectors_df = encode_usable_records(create_stops_df(spark, overrides)).select(
        *map(vector, FEATURE_SETS.values())
    )
    assert dict(zip(FEATURE_SETS, vectors_df.first())) == {
        "base16": [1, 28, 2008, 6, 1, -1, 0, 1, 0, -1, 0, 0, 0, 0, 0, 1],
        "gender16": [1, 28, 2008, 6, -1, 0, 1, 0, -1, 1, 0, 0, 0, 0, 0, 1],
        "alt15": [1, 28, 2008, 6, 0, 1, 0, 1, -1, 0, 0, 0, 0, 0, 1],
    }


def test_feature_names_in_order():
    assert {name: " ".join(features) for name, features in FEATURE_SETS.items()} == {
        "base16": "time_of_stop vehicle_type year race gender violation_type "
        "contributed_to_accident accident belts property_damage fatal commercial_license hazmat "
        "commercial_vehicle alcohol work_zone",
        "gender16": "time_of_stop vehicle_type year race violation_type contributed_to_accident "
        "accident belts property_damage personal_injury fatal commercial_license hazmat "
        "commercial_vehicle alcohol work_zone",
        "alt15": "time_of_stop vehicle_type year race contributed_to_accident accident belts "
        "personal_injury property_damage fatal commercial_license hazmat commercial_vehicle "
        "alcohol work_zone",
    }


def test_unknown_gender_gets_label_zero_unless_skipped(spark):
    codes_df = encode_usable_records(
        create_stops_df(spark, *({"gender": gender} for gender in "FMU"))
    )
    labels_df = codes_df.select(
        binary_label(GENDER_TASK), class_name(GENDER_TASK, binary_label(GENDER_TASK))
    )
    assert labels_df.collect() == [(1.0, "Female"), (0.0, "Male"), (0.0, "Male")]
    assert [
        row.label
        for row in build_labeled_examples(
            codes_df, [GENDER_TASK], skip_unknown=True
        ).collect()
    ] == [1, 0]


def test_strict_run_quarantines_and_then_fails(spark, awkward, tmp_path):
    with pytest.raises(UnreadableValueError):
        encoding_failures(spark, awkward, tmp_path, strict=True)
    assert not Store(spark, tmp_path).read("encoding_failures").isEmpty()


def test_strict_run_accepts_defaulted_values(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"stops": [made_up.make_record(row_id=1, year="3503")]}
    )
    assert encoding_failures(spark, data_dir, strict=True).isEmpty()
