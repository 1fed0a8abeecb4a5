"""DuckDB reference SQL for the update stream queries' results after all input is processed."""

from kerbside.plans.clusters_sql import cluster_assignment_sql
from kerbside.plans.dictionaries_sql import MESSAGES_CTE, dictionaries_cte
from kerbside.plans.encoding_sql import (
    BASE16_VECTOR,
    unpivot_fields_sql,
    usable_codes_sql,
)
from kerbside.plans.forests_sql import forest_ctes
from kerbside.plans.loading_sql import CURRENT_VERSION_CTES
from kerbside.presets import DICTIONARY_FIELDS

CURRENT_FEATURES = f"""
WITH {CURRENT_VERSION_CTES}
SELECT raw.row_id, raw.update_id, {BASE16_VECTOR} AS base16
FROM ({usable_codes_sql("current_records")})
"""

UNSEEN_VALUES = f"""
WITH {MESSAGES_CTE}, {dictionaries_cte("stops")}
SELECT field, value, count(*) AS update_count, min(sent_at) AS first_sent_at
FROM ({unpivot_fields_sql("messages", DICTIONARY_FIELDS, keep="sent_at")})
    ANTI JOIN dictionaries USING (field, value)
GROUP BY field, value
"""

DAILY_CLUSTER_SIZES = f"""
WITH {CURRENT_VERSION_CTES}
SELECT
    CASE WHEN stop_date GLOB '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]' AND stop_date[7:] > '0000'
        THEN try_strptime(stop_date, '%m/%d/%Y')::DATE END AS stop_day,
    cluster_id, count(*) AS row_count
FROM ({cluster_assignment_sql("latest_updates")}) GROUP BY ALL
"""

DAILY_SUCCESS_RATES = f"""
WITH {forest_ctes("(SELECT DISTINCT * FROM stop_updates)", "update_id")}, {MESSAGES_CTE}
SELECT forest, sent_at::DATE AS sent_day, count(*) AS scored,
    count(*) FILTER (prediction = 1) AS predicted_positive,
    count(*) FILTER (prediction <> label) AS errors,
    100 * avg((prediction = label)::INT) AS success_rate
FROM scores JOIN messages ON key = update_id WHERE label IS NOT NULL GROUP BY ALL
"""
