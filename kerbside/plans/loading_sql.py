"""DuckDB reference SQL for the loading queries. The ``*_CTES`` are shared across queries."""

from kerbside.plans.encoding_sql import (
    BASE16_VECTOR,
    CODE_EXPRESSIONS,
    USABLE_PREDICATE,
    usable_codes_sql,
)
from kerbside.presets import DICTIONARY_FIELDS
from kerbside.schema import FILE_FIELDS, RECORD_FIELDS

_RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
_FIELD_PROJECTION = ", ".join(
    f"fields[{FILE_FIELDS.index(name) + 1}] AS {name}" for name in RECORD_FIELDS
)
_IS_HEADER = (
    "line_text = first_value(line_text) OVER (PARTITION BY file_id ORDER BY line_no)"
)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

EXPORT_CTES = f"""
export_bodies AS (
    SELECT *, {_IS_HEADER} AS is_header,
        CASE WHEN length(line_text) >= 4
            THEN rtrim(substr(line_text, 1, length(line_text) - 4), ';') END AS body
    FROM stop_lines
),
export_lines AS (
    SELECT *, string_split(body, ';') AS fields,
        CASE WHEN body = '' THEN 0 ELSE len(string_split(body, ';')) END::INT AS field_count
    FROM export_bodies
),
export_records AS (
    SELECT file_id, {_FIELD_PROJECTION} FROM export_lines WHERE NOT is_header AND field_count IN (34, 35)
)"""

CSV_CTES = f"""
csv_lines AS (
    SELECT *, {_IS_HEADER} AS is_header,
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
        ] AS fields
    FROM stop_csv_lines
),
csv_records AS (
    SELECT file_id, {_FIELD_PROJECTION}
    FROM csv_lines
    WHERE NOT is_header AND regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN}){{34,35}}')
)"""

CURRENT_VERSION_CTES = """
latest_updates AS (
    SELECT * FROM stop_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
),
current_records AS (
    SELECT * FROM latest_updates
    UNION ALL BY NAME
    SELECT * FROM stops ANTI JOIN latest_updates USING (row_id)
)"""

EXPORT_RECORDS = f"WITH {EXPORT_CTES} SELECT * FROM export_records"

CSV_RECORDS = f"WITH {CSV_CTES} SELECT * FROM csv_records"

REJECTED_LINES = f"""
WITH {EXPORT_CTES}
SELECT file_id, line_no,
    CASE WHEN field_count IS NULL THEN 'too_short'
        WHEN field_count < 34 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
    field_count, line_text
FROM export_lines
WHERE NOT is_header AND coalesce(field_count, 0) NOT IN (34, 35)
"""

FILE_AUDIT = f"""
WITH {EXPORT_CTES},
lines AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (is_header) AS headers,
        count(*) FILTER (NOT is_header AND field_count = 34) AS accepted_34,
        count(*) FILTER (NOT is_header AND field_count = 35) AS accepted_35,
        count(*) FILTER (NOT is_header AND coalesce(field_count, 0) NOT IN (34, 35)) AS rejected
    FROM export_lines GROUP BY file_id
),
records AS (
    SELECT file_id, count(*) FILTER (NOT ({USABLE_PREDICATE})) AS unusable,
        count(*) - count(DISTINCT [{_RECORD_COLUMNS}]) AS repeated
    FROM export_records GROUP BY file_id
)
SELECT lines.*, coalesce(unusable, 0) AS unusable, coalesce(repeated, 0) AS repeated
FROM lines LEFT JOIN records USING (file_id)
"""

_FIRST_FAILURE_CASES = " ".join(
    f"WHEN ({CODE_EXPRESSIONS[name]}) IS NULL THEN {{'field': '{name}', 'value': {name}}}"
    for name in ("time_of_stop", "vehicle_type", "year")
)

STRICT_FAILURES = f"""
WITH {EXPORT_CTES},
bound AS (SELECT file_id, line_no, line_text, is_header, field_count, {_FIELD_PROJECTION} FROM export_lines),
judged AS (
    SELECT file_id, line_no,
        CASE WHEN is_header THEN NULL
            WHEN field_count IS NULL THEN {{'field': NULL, 'value': line_text}}
            WHEN field_count IN (34, 35) THEN CASE {_FIRST_FAILURE_CASES} END END AS failure
    FROM bound
),
files AS (
    SELECT file_id, count(failure) AS failures,
        min(line_no) FILTER (failure IS NOT NULL) AS line_no
    FROM judged GROUP BY file_id
)
SELECT file_id, failures = 0 AS passed, failures, line_no, failure.field, failure.value,
    CASE WHEN failures = 0 THEN NULL WHEN failure.field IS NULL THEN 'short_line'
        WHEN length(failure.value) < 2 THEN 'too_short' ELSE 'not_a_number' END AS reason
FROM files LEFT JOIN judged USING (file_id, line_no)
"""

SHIFTED_RECORDS = f"""
WITH {EXPORT_CTES}
SELECT file_id, line_no, fields[29] AS loaded_race, fields[20] AS state,
    fields[21] AS vehicle_type, fields[22] AS year, fields[30] AS race, fields[31] AS gender
FROM export_lines
WHERE NOT is_header AND field_count = 35
    AND fields[19] IN ('Yes', 'No') AND fields[29] IN ('Yes', 'No')
"""

ALL_RECORDS = f"""
WITH {EXPORT_CTES}, {CSV_CTES}
SELECT 'stop_lines' AS source_table, {_RECORD_COLUMNS} FROM export_records
UNION ALL SELECT 'stop_csv_lines', {_RECORD_COLUMNS} FROM csv_records
UNION ALL SELECT 'stops', {", ".join(f"coalesce({name}, '')" for name in RECORD_FIELDS)} FROM stops
"""

MERGED_RECORDS = f"""
WITH {CURRENT_VERSION_CTES} SELECT row_id, update_id, {_RECORD_COLUMNS} FROM current_records
"""

OUTPUT_COUNTS = f"""
WITH {EXPORT_CTES}, codes AS ({usable_codes_sql("export_records")})
SELECT 'records' AS output_name, count(*) AS row_count FROM export_records
UNION ALL SELECT 'rejected_lines', count(*) FROM ({REJECTED_LINES})
UNION ALL SELECT 'features', count(*) FROM codes
UNION ALL SELECT 'unusable_records', count(*) FROM export_records WHERE NOT ({USABLE_PREDICATE})
UNION ALL SELECT 'dictionaries',
    {" + ".join(f"count(DISTINCT {name})" for name in DICTIONARY_FIELDS)} FROM export_records
UNION ALL SELECT 'centers', least(count(DISTINCT {BASE16_VECTOR}), 2) FROM codes
UNION ALL SELECT 'cluster_report', count(*) FROM codes
UNION ALL SELECT 'success_rates', 2
"""
