"""DuckDB reference SQL for the queries on stored cluster centers."""

from kerbside.plans.encoding_sql import (
    BASE16_VECTOR,
    unpivot_fields_sql,
    usable_codes_sql,
)
from kerbside.plans.loading_sql import CURRENT_VERSION_CTES
from kerbside.presets import BASE16, REPORT_FIELDS


def cluster_assignment_sql(table: str) -> str:
    """Build SQL that assigns a table's usable rows to their nearest center.

    The ``gaps`` column holds the absolute difference from that center for each feature.
    """
    return f"""
    SELECT raw.*, nearest.* FROM (
        SELECT raw, (
            SELECT min({{
                'squared_distance': list_sum([gap * gap FOR gap IN gaps]),
                'cluster_id': cluster_id,
                'gaps': gaps
            }})
            FROM (
                SELECT cluster_id, [abs(base16[i] - center[i]) FOR i IN range(1, 17)] AS gaps
                FROM given_centers
            )
        ) AS nearest
        FROM (SELECT raw, {BASE16_VECTOR} AS base16 FROM ({usable_codes_sql(table)}))
    )
    WHERE nearest IS NOT NULL"""


_ASSIGNED_CTE = f"assigned AS ({cluster_assignment_sql('stops')})"

NEAREST_CENTERS = (
    f"WITH {_ASSIGNED_CTE} SELECT row_id, cluster_id, squared_distance FROM assigned"
)

CLUSTER_SIZES = f"""
WITH {_ASSIGNED_CTE}
SELECT cluster_id, count(row_id) AS row_count,
    count(row_id) / nullif((SELECT count(*) FROM assigned), 0) AS share,
    coalesce(sum(squared_distance), 0) AS cost
FROM given_centers LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
"""

CLUSTER_PREVIEW = f"""
WITH {_ASSIGNED_CTE}
SELECT row_id, {", ".join(REPORT_FIELDS)}, cluster_id FROM assigned
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY row_id) <= 50
"""

CLUSTER_PROFILE = f"""
WITH {_ASSIGNED_CTE},
counts AS (
    SELECT cluster_id, field, value, count(*) AS row_count
    FROM ({unpivot_fields_sql("assigned", REPORT_FIELDS, keep="cluster_id")}) GROUP BY ALL
),
shares AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY cluster_id, field) AS share FROM counts
)
SELECT *,
    share * sum(row_count) OVER (PARTITION BY field)
        / sum(row_count) OVER (PARTITION BY field, value) AS lift
FROM shares
"""

TOP_VEHICLES = f"""
WITH {_ASSIGNED_CTE},
counts AS (
    SELECT cluster_id, coalesce(make, '') AS make, coalesce(model, '') AS model,
        count(*) AS row_count
    FROM assigned GROUP BY ALL
)
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY row_count DESC, make, model)::INT AS place,
    make, model, row_count
FROM counts QUALIFY place <= 10
"""

OUTLIERS = f"""
WITH {_ASSIGNED_CTE}
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY squared_distance DESC, row_id)::INT
        AS place,
    row_id, squared_distance, {list(BASE16)}[list_position(gaps, list_max(gaps))] AS main_feature
FROM assigned QUALIFY place <= 100
"""

ASSIGNMENT_CHANGES = f"""
WITH {CURRENT_VERSION_CTES}, earlier AS ({cluster_assignment_sql("stops")}),
later AS ({cluster_assignment_sql("latest_updates")})
SELECT row_id, latest_updates.update_id,
    earlier.cluster_id AS old_cluster_id, later.cluster_id AS new_cluster_id,
    CASE WHEN old_cluster_id IS NULL AND new_cluster_id IS NULL THEN 'skipped'
        WHEN old_cluster_id IS NULL THEN 'added' WHEN new_cluster_id IS NULL THEN 'removed'
        WHEN old_cluster_id <> new_cluster_id THEN 'moved' ELSE 'same' END AS outcome
FROM latest_updates LEFT JOIN earlier USING (row_id) LEFT JOIN later USING (row_id)
"""
