"""DuckDB reference SQL for the dictionary queries."""

from kerbside.plans.encoding_sql import unpivot_fields_sql
from kerbside.plans.loading_sql import EXPORT_CTES
from kerbside.presets import DICTIONARY_FIELDS, INDEX_COLUMNS

MESSAGES_CTE = "messages AS (SELECT DISTINCT * FROM stop_updates)"


def dictionaries_cte(table: str) -> str:
    return f"""
    dictionaries AS (
        SELECT field, value,
            row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS idx,
            count(*) AS row_count
        FROM ({unpivot_fields_sql(table, DICTIONARY_FIELDS)}) GROUP BY field, value
    )"""


def indexed_cte(table: str) -> str:
    index_columns_sql = ", ".join(
        f"""(SELECT idx::DOUBLE FROM dictionaries
            WHERE field = '{name}' AND value = coalesce({name}, '')) AS {name}_index"""
        for name in DICTIONARY_FIELDS
    )
    return f"indexed AS (SELECT *, {index_columns_sql} FROM {table})"


INDEXED_STOPS_CTES = f"{dictionaries_cte('stops')}, {indexed_cte('stops')}"

DICTIONARIES = f"WITH {dictionaries_cte('stops')} SELECT * FROM dictionaries"

EXPORT_DICTIONARIES = f"""
WITH {EXPORT_CTES}, {dictionaries_cte("export_records")} SELECT * FROM dictionaries
"""

INDEXED_EXPORT_RECORDS = f"""
WITH {EXPORT_CTES}, {dictionaries_cte("export_records")}, {indexed_cte("export_records")}
SELECT file_id, {", ".join(f"{name}, {name}_index" for name in DICTIONARY_FIELDS)} FROM indexed
"""

INDEXED_UPDATES = f"""
WITH {MESSAGES_CTE}, {dictionaries_cte("stops")}, {indexed_cte("messages")}
SELECT update_id, row_id, {", ".join(INDEX_COLUMNS)},
    {" + ".join(f"({name} IS NULL)::INT" for name in INDEX_COLUMNS)} AS unseen_fields
FROM indexed
"""

_DECODED_COLUMNS = [
    f"{name}_index, coalesce({name}, '') AS {name}_decoded"
    for name in DICTIONARY_FIELDS
]

DECODED_INDICES = f"WITH {INDEXED_STOPS_CTES} SELECT row_id, {', '.join(_DECODED_COLUMNS)} FROM indexed"

EXTENDED_DICTIONARIES = f"""
WITH {MESSAGES_CTE}, {dictionaries_cte("stops")},
delivered AS (
    SELECT field, value, count(*) AS new_count
    FROM ({unpivot_fields_sql("messages", DICTIONARY_FIELDS)}) GROUP BY field, value
)
SELECT field, value,
    row_number() OVER (PARTITION BY field ORDER BY idx NULLS LAST, new_count DESC, value) - 1
        AS idx,
    coalesce(row_count, 0) AS old_count, coalesce(new_count, 0) AS new_count
FROM dictionaries FULL JOIN delivered USING (field, value)
"""

ONE_HOT_DL_STATE = f"""
WITH {INDEXED_STOPS_CTES},
sized AS (SELECT *, max(dl_state_index::BIGINT) OVER () AS slots FROM indexed)
SELECT row_id, dl_state_index, [(slot = dl_state_index)::DOUBLE FOR slot IN range(slots)] AS one_hot
FROM sized
"""

STATE_LIST_POSITIONS = """
WITH known AS (
    SELECT entry, (row_number() OVER (ORDER BY entry) - 1)::INT AS place
    FROM (SELECT DISTINCT state AS entry FROM state_list WHERE state <> ' ')
)
SELECT row_id,
    coalesce((SELECT place FROM known WHERE entry = state), -1) AS state_position,
    coalesce((SELECT place FROM known WHERE entry = driver_state), -1) AS driver_state_position,
    coalesce((SELECT place FROM known WHERE entry = dl_state), -1) AS dl_state_position
FROM stops
"""

SORTED_POSITION_CODES = """
SELECT row_id,
    rank() OVER (ORDER BY coalesce(state, '')) - 1 AS state_code,
    rank() OVER (ORDER BY coalesce(location, '')) - 1 AS location_code
FROM stops
"""
