"""DuckDB reference SQL for the encoding queries, plus shared encoding expressions."""

from collections.abc import Sequence

from kerbside.presets import BASE16, FLAG_FIELDS
from kerbside.schema import RECORD_FIELDS

CODE_EXPRESSIONS = {
    "time_of_stop": """CASE WHEN regexp_matches(time_of_stop, '^[-+0-9][0-9]') THEN CASE
        WHEN try_cast(time_of_stop[:2] AS INT) BETWEEN 0 AND 5 THEN 0
        WHEN try_cast(time_of_stop[:2] AS INT) BETWEEN 6 AND 11 THEN 1
        WHEN try_cast(time_of_stop[:2] AS INT) BETWEEN 12 AND 23 THEN 2 ELSE -1 END END""",
    "vehicle_type": """CASE WHEN coalesce(length(vehicle_type), 0) < 2 THEN NULL
        WHEN vehicle_type[1] NOT IN ('0', '1', '2') THEN -1
        WHEN vehicle_type[2] BETWEEN '0' AND '9' THEN try_cast(vehicle_type[:2] AS INT) END""",
    "year": """CASE WHEN coalesce(length(year), 0) <> 4 OR year[1] NOT IN ('1', '2') THEN 2001
        WHEN NOT regexp_full_match(year, '[0-9]+') THEN NULL
        WHEN try_cast(year AS INT) BETWEEN 1940 AND 2017 THEN try_cast(year AS INT)
        ELSE 2001 END""",
    "race": """CASE race WHEN 'WHITE' THEN 0 WHEN 'ASIAN' THEN 1 WHEN 'BLACK' THEN 2
        WHEN 'OTHER' THEN 3 WHEN 'No' THEN 4 WHEN 'NATIVE AMERICAN' THEN 5 WHEN 'HISPANIC' THEN 6
        ELSE -1 END""",
    "gender": "CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END",
    "violation_type": """CASE violation_type WHEN 'Citation' THEN 0 WHEN 'Warning' THEN 1
        ELSE -1 END""",
    **{
        name: f"CASE {name} WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 ELSE -1 END"
        for name in FLAG_FIELDS
    },
}
_CODE_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in CODE_EXPRESSIONS.items()
)

USABLE_PREDICATE = " AND ".join(
    f"({expr}) IS NOT NULL" for expr in CODE_EXPRESSIONS.values()
)


def usable_codes_sql(table: str) -> str:
    """Build SQL that encodes usable rows, keeping the source columns in the ``raw`` struct."""
    return f"SELECT raw, {_CODE_COLUMNS} FROM {table} AS raw WHERE {USABLE_PREDICATE}"


def vector_sql(features: Sequence[str]) -> str:
    return f"[{', '.join(features)}]::DOUBLE[]"


def unpivot_fields_sql(
    table: str, fields: Sequence[str], keep: str = "NULL AS nothing"
) -> str:
    """Build SQL that unpivots ``fields`` into rows, replacing nulls with empty strings."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS field, coalesce({name}, '') AS value FROM {table}"
        for name in fields
    )


BASE16_VECTOR = vector_sql(BASE16)

CODES_CTE = f"codes AS ({usable_codes_sql('stops')})"

_UNPIVOTED_CODES = " UNION ALL ".join(
    f"SELECT '{name}' AS field, coalesce({name}, '') AS value, {expr} AS code FROM stops"
    for name, expr in CODE_EXPRESSIONS.items()
)

ENCODED_STOPS = f"SELECT row_id, {_CODE_COLUMNS} FROM stops"

FAILURES = " UNION ALL ".join(f"""SELECT row_id, '{name}' AS field, {name} AS value,
        CASE WHEN length({name}) >= 2 THEN 'not_a_number' ELSE 'too_short' END AS reason
    FROM stops WHERE ({expr}) IS NULL""" for name, expr in CODE_EXPRESSIONS.items())

COVERAGE = f"""
WITH cells AS (SELECT *, code = -1 OR (code = 2001 AND value <> '2001') AS filled FROM ({_UNPIVOTED_CODES}))
SELECT field, count(*) FILTER (NOT filled) AS recognized, count(*) FILTER (filled) AS defaulted,
    count(value) FILTER (code IS NULL) AS failed,
    count(DISTINCT value) FILTER (filled) AS defaulted_values
FROM (SELECT unnest({list(CODE_EXPRESSIONS)}) AS field) LEFT JOIN cells USING (field)
GROUP BY field
"""

YEAR_REPAIRS = f"""
SELECT value, code AS year,
    CASE WHEN code IS NULL THEN 'failed' WHEN code::TEXT = value THEN 'kept' ELSE 'replaced' END
        AS outcome,
    count(*) AS row_count
FROM ({_UNPIVOTED_CODES}) WHERE field = 'year' GROUP BY value, code
"""

DISTINCT_VALUES = (
    f"SELECT DISTINCT field, value FROM ({unpivot_fields_sql('stops', RECORD_FIELDS)})"
)

DISTINCT_CODES = f"""
SELECT field, code, count(*) AS row_count, count(DISTINCT value) AS text_count
FROM ({_UNPIVOTED_CODES}) GROUP BY field, code
"""

OUT_OF_STATE_FLAGS = """
SELECT row_id, state, (state <> 'MD')::INT AS out_of_state FROM stops WHERE length(state) = 2
"""

OUTCOME_SUMMARY = f"""
WITH {CODES_CTE}
SELECT time_of_stop, race, gender,
    CASE WHEN length(raw.state) = 2 THEN (raw.state <> 'MD')::INT ELSE -1 END AS out_of_state,
    count(*) AS row_count,
    count(*) FILTER (violation_type = 0) AS citations,
    count(*) FILTER (violation_type = 1) AS warnings,
    count(*) FILTER (personal_injury = 1) AS injuries,
    citations / nullif(citations + warnings, 0) AS citation_share
FROM codes GROUP BY 1, 2, 3, 4
"""
