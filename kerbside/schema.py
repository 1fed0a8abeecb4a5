"""Explicit schemas for stop files and tables. Schema inference is never used."""

# Source file fields in positional order. The last field is optional.
FILE_FIELDS = (
    "stop_date",
    "time_of_stop",
    "agency",
    "district",
    "description",
    "location",
    "latitude",
    "longitude",
    "accident",
    "belts",
    "personal_injury",
    "property_damage",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
    "state",
    "vehicle_type",
    "year",
    "make",
    "model",
    "color",
    "violation_type",
    "charge",
    "article",
    "contributed_to_accident",
    "race",
    "gender",
    "driver_city",
    "driver_state",
    "dl_state",
    "patrol_type",
    "geolocation",
)

# Fields excluded from the record table during ingestion.
SKIPPED_FIELDS = (
    "stop_date",
    "district",
    "latitude",
    "longitude",
    "charge",
    "article",
    "patrol_type",
    "geolocation",
)

RECORD_FIELDS = tuple(field for field in FILE_FIELDS if field not in SKIPPED_FIELDS)

_FIELD_COLUMNS = ", ".join(f"{field} string" for field in FILE_FIELDS)
_LINE_COLUMNS = "file_id bigint, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "stops": f"row_id bigint, {_FIELD_COLUMNS}",
    "stop_lines": _LINE_COLUMNS,
    "stop_csv_lines": _LINE_COLUMNS,
    "stop_updates": (
        "update_id bigint, row_id bigint, changed_at timestamp_ntz, sent_at timestamp_ntz, "
        + _FIELD_COLUMNS
    ),
    "given_centers": "cluster_id bigint, center array<double>",
    "forest_nodes": (
        "forest string, tree_no bigint, node_no bigint, feature string, threshold double, vote int"
    ),
    "state_list": "state string",
}
