"""DuckDB reference SQL for the feature queries."""

from kerbside.plans.dictionaries_sql import INDEXED_STOPS_CTES
from kerbside.plans.encoding_sql import (
    BASE16_VECTOR,
    CODES_CTE,
    usable_codes_sql,
    vector_sql,
)
from kerbside.presets import ALT15, BASE16, DICTIONARY_FIELDS, GENDER16, INDEX_COLUMNS

FEATURE_VECTORS = f"""
WITH {CODES_CTE}
SELECT raw.row_id, {BASE16_VECTOR} AS base16, {vector_sql(GENDER16)} AS gender16,
    {vector_sql(ALT15)} AS alt15
FROM codes
"""

_INDEX_VECTORS = " UNION ALL ".join(
    f"SELECT row_id, '{name}', [{name}_index] FROM indexed"
    for name in DICTIONARY_FIELDS
)

STACKED_VECTORS = f"""
WITH {CODES_CTE}, {INDEXED_STOPS_CTES}
SELECT raw.row_id, 'base16' AS source_name, {BASE16_VECTOR} AS features FROM codes
UNION ALL {_INDEX_VECTORS}
"""

WIDE_VECTORS = f"""
WITH {INDEXED_STOPS_CTES}
SELECT raw.row_id, {vector_sql([*BASE16, *(f"raw.{name}" for name in INDEX_COLUMNS)])} AS features
FROM ({usable_codes_sql("indexed")})
"""

SPARSE_VECTORS = f"""
WITH {INDEXED_STOPS_CTES},
widths AS (
    SELECT list_position({list(DICTIONARY_FIELDS)}, field) AS block, count(*) - 1 AS width
    FROM dictionaries GROUP BY field
),
blocks AS (SELECT *, 16 + sum(width) OVER (ORDER BY block) - width AS first_slot FROM widths),
cells AS (SELECT row_id, unnest(range(23)) AS place, unnest(features) AS x FROM ({WIDE_VECTORS})),
entries AS (
    SELECT row_id, place AS slot, x FROM cells WHERE place < 16 AND x <> 0
    UNION ALL
    SELECT row_id, (first_slot + x)::BIGINT, 1
    FROM cells JOIN blocks ON block = place - 15 WHERE x < width
)
SELECT row_id, (SELECT 16 + sum(width) FROM widths)::BIGINT AS vector_size,
    list(slot ORDER BY slot) AS slots, list(x ORDER BY slot) AS slot_values
FROM entries GROUP BY row_id
"""

LABELED_EXAMPLES = f"""
WITH {CODES_CTE}
SELECT raw.row_id, 'injury' AS task, coalesce(raw.personal_injury = 'Yes', false)::DOUBLE AS label,
    {BASE16_VECTOR} AS features
FROM codes
UNION ALL
SELECT raw.row_id, 'gender', coalesce(raw.gender = 'F', false)::DOUBLE, {vector_sql(GENDER16)}
FROM codes
"""

FEATURE_STATISTICS = f"""
WITH {CODES_CTE},
features AS (SELECT unnest({list(BASE16)}) AS feature, unnest(range(16))::INT AS slot),
cells AS (SELECT unnest({list(BASE16)}) AS feature, unnest({BASE16_VECTOR})::INT AS code FROM codes)
SELECT feature, slot, min(code) AS min_code, max(code) AS max_code, avg(code) AS mean,
    stddev_pop(code) AS std_dev,
    var_pop(code) / nullif(sum(var_pop(code)) OVER (), 0) AS variance_share
FROM features LEFT JOIN cells USING (feature) GROUP BY feature, slot
"""

LABEL_RATES = f"""
WITH cells AS (
    SELECT task, label, unnest(features)::INT AS code,
        unnest(CASE task WHEN 'injury' THEN {list(BASE16)} ELSE {list(GENDER16)} END) AS feature
    FROM ({LABELED_EXAMPLES})
),
tasks AS (SELECT task, avg(label) AS task_share FROM cells GROUP BY task)
SELECT task, feature, code, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
    avg(label) AS positive_share, avg(label) / nullif(task_share, 0) AS lift
FROM cells JOIN tasks USING (task) GROUP BY task, feature, code, task_share
"""
