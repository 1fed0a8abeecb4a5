"""Synthetic records, lines and messages for tests, many of them deliberately malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.presets import FLAG_FIELDS
from kerbside.schema import FILE_FIELDS, TABLE_SCHEMAS

DEFAULT_RECORD = {
    **dict.fromkeys(FLAG_FIELDS, "No"),
    "stop_date": "03/14/2015",
    "time_of_stop": "17:11:00",
    "agency": "VRP",
    "district": "Sector 1, North",
    "description": "UNLIT REAR LAMP",
    "location": "12 MILL LANE",
    "latitude": "",
    "longitude": "",
    "state": "MD",
    "vehicle_type": "02 - Passenger Car",
    "year": "2008",
    "make": "VENILRA",
    "model": "4DR",
    "color": "BLACK",
    "violation_type": "Citation",
    "charge": "R47",
    "article": "Road Code",
    "race": "BLACK",
    "gender": "M",
    "driver_city": "ORATON",
    "driver_state": "MD",
    "dl_state": "MD",
    "patrol_type": "P1",
    "geolocation": "",
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "NULL",
    "\t",
    '"',
    "\\",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f697",
]

FIELD_VALUE_CHOICES = {
    **{flag: ["No", "No", "No", "Yes", "yes"] for flag in FLAG_FIELDS},
    "stop_date": [
        *(
            "03/14/2015",
            "02/29/2016",
            "02/29/2015",
            "13/01/2015",
            "3/14/2015",
            "03/14/2015 ",
        ),
        *(
            "01/01/0000",
            "01/01/0001",
            "10/10/1582",
            "02/29/1500",
            "12/31/9999",
            "٠٣/14/2015",
        ),
    ],
    "time_of_stop": [
        *(
            "00:00:00",
            "05:59:59",
            "06:00:00",
            "11:59",
            "12",
            "18:00:00",
            "23:59:59",
            "24:00:00",
        ),
        *("-1:00", "-0:00", "+7:00", "8:40:00"),
    ],
    "district": [
        "Sector 1, North",
        "Sector 1, North",
        "Sector 2, South",
        "sector 2, south",
    ],
    "description": ['A "KEEP OUT" BOARD', "BRAKES, WIPERS", "LONG " * 1200, "C:\\"],
    "location": [
        *(["12 MILL LANE"] * 30),
        *(f"{number} HIGH STREET" for number in range(60)),
    ],
    "state": ["MD", "MD", "md", "QK", "MD ", "No", "\U0001f697\U0001f697"],
    "vehicle_type": [
        "02 - Car",
        "02 - Car",
        "05 - Pickup",
        "28",
        "30 - Cart",
        "Pickup",
        "2 - Car",
    ],
    "year": [
        "1939",
        "1940",
        "1968",
        "1999",
        "2001",
        "2005",
        "2011",
        "2017",
        "2018",
        "0",
        "20O4",
    ],
    "make": ["VENILRA", "venilra", "GALODX", "SALURVO"],
    "model": ["4DR", "VAN", "2DR"],
    "color": ["BLACK", "BLUE", "TAN"],
    "violation_type": ["Citation", "Warning", "Repair Order"],
    "race": [
        "WHITE",
        "ASIAN",
        "BLACK",
        "OTHER",
        "No",
        "NATIVE AMERICAN",
        "HISPANIC",
        "white",
    ],
    "gender": ["M", "F", "U", "f"],
    "driver_city": ["ORATON", "BREAFIELD"],
    "driver_state": ["MD", "QK", "BA", "ZZ"],
    "dl_state": ["MD", "MD", "QK", "BA"],
}


def _make_center(cluster_id: int, vehicle_type: float, year: float) -> dict:
    return {
        "cluster_id": cluster_id,
        "center": [1.5, vehicle_type, year, 2.0, *[0.25] * 12],
    }


# The year 2005 is equidistant from the first two centers; the last center yields an empty cluster.
CENTERS = [
    _make_center(7, 2.5, 1999),
    _make_center(-3, 2.5, 2011),
    _make_center(2**40, 26, 2006),
    _make_center(4, 3, 1950),
    _make_center(5, 29, 1700),
]

FOREST_NODES = [
    dict(zip(("forest", "tree_no", "node_no", "feature", "threshold", "vote"), node))
    for node in [
        ("injury", 0, 1, "accident", 0.5, 0),
        ("injury", 0, 2, "year", 2001.0, 0),
        ("injury", 0, 3, None, None, 1),
        ("injury", 0, 4, "year", 1900.0, 0),
        ("injury", 0, 5, "no such field", 1.0, 1),
        ("injury", 0, 8, "belts", 0.0, 1),
        ("injury", 0, 9, "race", None, 0),
        ("injury", 0, 10, None, None, 0),
        ("injury", 0, 11, None, None, 0),
        ("injury", 0, 16, None, None, 0),
        ("injury", 0, 17, None, None, 1),
        ("injury", 2**35, 1, "race", -0.5, 0),
        ("injury", 2**35, 2, "gender", 0.0, 1),
        ("injury", 2**35, 3, "personal_injury", 0.0, 0),
        ("injury", 2**35, 4, None, None, 0),
        ("injury", 2**35, 6, None, None, 0),
        ("injury", 2**35, 7, None, None, 1),
        ("injury", 9, 2, None, None, 1),
        ("gender", 0, 1, None, None, 1),
        ("another", 0, 1, "alcohol", float("inf"), 0),
        ("another", 0, 2, None, None, 1),
        ("another", 0, 3, None, None, 0),
        ("rootless", 0, 3, None, None, 1),
    ]
]


def make_record(**overrides) -> dict:
    return DEFAULT_RECORD | overrides


def export_line(fields: dict, suffix: str = "####") -> str:
    return ";".join(fields[name] or "" for name in FILE_FIELDS) + suffix


def csv_line(fields: dict) -> str:
    values = (fields[name] or "" for name in FILE_FIELDS)
    return ",".join(
        '"' + v.replace('"', '""') + '"' if set(v) & set('",') else v for v in values
    )


HEADER = export_line({name: name for name in FILE_FIELDS})


def make_message(
    update_id: int, row_id: int, changed: int, sent_day: int = 1, **overrides
) -> dict:
    """Build a feed message with ``changed_at`` set to 2017-10-01 plus ``changed`` minutes."""
    return make_record(
        update_id=update_id,
        row_id=row_id,
        changed_at=datetime(2017, 10, 1) + timedelta(minutes=changed),
        sent_at=datetime(2017, 10, sent_day, 23, update_id % 60),
        **overrides,
    )


def make_dirty_record(rng: random.Random) -> dict:
    """Return a random record with some edge-case values, or the default with probability 1/3."""
    if rng.random() < 1 / 3:
        return make_record()
    choices = {
        name: EDGE_CASE_TEXTS if rng.random() < 0.1 else values
        for name, values in FIELD_VALUE_CHOICES.items()
    }
    return make_record(**{name: rng.choice(values) for name, values in choices.items()})


def _make_export_files(rng: random.Random) -> dict[int, list[str]]:
    base_line = export_line(DEFAULT_RECORD, suffix="")
    malformed_lines = [
        *(
            "",
            "ab",
            "\U0001f697" * 3,
            "####",
            ";;;;;;;;",
            " ; ;####",
            base_line,
            csv_line(DEFAULT_RECORD),
        ),
        *(
            base_line + ";;;;####",
            base_line + "x;y####",
            base_line + "\U0001f697" * 4,
            base_line + base_line,
        ),
        export_line(make_record(patrol_type="")),
        export_line(make_record(description="LAMP; HORN")),
    ]
    body = [export_line(make_dirty_record(rng)) for _ in range(300)]
    return {
        1: [HEADER, *body[:200], HEADER, *malformed_lines, HEADER.upper(), ""],
        -2: [HEADER.upper(), *body[200:], HEADER, HEADER.upper()],
        3: [HEADER],
        4: ["\ufeff" + HEADER, HEADER, "\ufeff" + HEADER, body[0]],
        5: ["", "", body[1]],
        2**40: [body[2], body[3], body[2]],
    }


def _make_csv_files(rng: random.Random) -> dict[int, list[str]]:
    header = ",".join(FILE_FIELDS)
    base_line = csv_line(DEFAULT_RECORD)
    malformed_lines = [
        *(
            "",
            '"',
            base_line[:-1],
            base_line + ",",
            base_line[:40],
            base_line + '"open',
            base_line + '""',
        ),
        *(
            base_line.replace("VRP", value)
            for value in ('V"RP', '"V"RP', ' "VRP"', '""""', '"V\\"')
        ),
    ]
    body = [csv_line(make_dirty_record(rng)) for _ in range(80)]
    return {
        1: [header, *body, header, *malformed_lines],
        2: [header.upper(), header],
        3: [header],
    }


def make_line_table(files: dict[int, list[str]]) -> list[dict]:
    """Return one row per line, in reverse order within each file and with gaps in line numbers."""
    return [
        {"file_id": file_id, "line_no": 3 + 2 * index, "line_text": text}
        for file_id, lines in files.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    row_ids = [-5, 2**40, *range(400)]
    upsert_row_ids = [*([17] * 60), *range(330, 460)]
    messages = [
        make_message(
            2**33 + n,
            rng.choice(upsert_row_ids),
            rng.randrange(4),
            rng.choice([1, 2, 4, 9]),
        )
        | make_dirty_record(rng)
        | (
            {"location": f"NEW ROAD {rng.randrange(40)}", "color": "MINT"}
            if n % 4 == 0
            else {}
        )
        for n in range(240)
    ]
    return {
        "stops": [make_dirty_record(rng) | {"row_id": row_id} for row_id in row_ids],
        "stop_lines": make_line_table(_make_export_files(rng)),
        "stop_csv_lines": make_line_table(_make_csv_files(rng)),
        "stop_updates": messages + rng.choices(messages, k=60),
        "given_centers": CENTERS,
        "forest_nodes": FOREST_NODES,
        "state_list": [
            {"state": state} for state in ("QK", "MD", "BA", "MD", *EDGE_CASE_TEXTS)
        ],
    }


_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of the named table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_rows(data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return str(data_dir)


def write_text(path: Path, lines: list[str], newline: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + newline for line in lines).encode())
