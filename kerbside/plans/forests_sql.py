"""DuckDB reference SQL for the queries on stored forests."""

from kerbside.plans.clusters_sql import cluster_assignment_sql
from kerbside.plans.encoding_sql import (
    CODE_EXPRESSIONS,
    USABLE_PREDICATE,
    usable_codes_sql,
)
from kerbside.plans.loading_sql import CSV_CTES


def forest_ctes(table: str, key_col: str) -> str:
    """Build the CTEs that score each usable row with the stored forests.

    ``visits`` lists the nodes on each row's decision paths; ``scores`` holds its votes per forest.
    """
    return f"""
    RECURSIVE
    examples AS (
        SELECT raw.{key_col} AS key, [{", ".join(CODE_EXPRESSIONS)}] AS codes,
            MAP {{'injury': (personal_injury = 1)::INT, 'gender': (gender = 1)::INT}} AS labels
        FROM ({usable_codes_sql(table)})
    ),
    nodes AS (
        SELECT *, list_position({list(CODE_EXPRESSIONS)}, feature) AS slot,
            slot IS NULL OR threshold IS NULL OR 2 > (
                SELECT count(*) FROM forest_nodes AS child
                WHERE (child.forest, child.tree_no, child.node_no // 2)
                    = (node.forest, node.tree_no, node.node_no)
            ) AS is_leaf
        FROM forest_nodes AS node
    ),
    forests AS (SELECT forest, count(*) AS tree_count FROM nodes WHERE node_no = 1 GROUP BY forest),
    steps AS (
        SELECT key, codes, labels, unnest(
            (SELECT list({{'forest': forest, 'tree_no': tree_no, 'node_no': node_no}})
            FROM nodes WHERE node_no = 1), max_depth := 2)
        FROM examples
        UNION ALL
        SELECT key, codes, labels, forest, tree_no, 2 * node_no + (codes[slot] > threshold)::INT
        FROM steps JOIN nodes USING (forest, tree_no, node_no) WHERE NOT is_leaf
    ),
    visits AS (
        SELECT key, labels[forest] AS label, nodes.*
        FROM steps JOIN nodes USING (forest, tree_no, node_no)
    ),
    scores AS (
        SELECT key, forest, label, count(*)::INT AS tree_count,
            count(*) FILTER (vote = 1)::INT AS votes, (2 * votes > tree_count)::DOUBLE AS prediction
        FROM visits WHERE is_leaf GROUP BY key, forest, label
    )"""


_SCORED_STOPS_CTES = forest_ctes("stops", "row_id")

VOTE_SCORES = f"""
WITH {_SCORED_STOPS_CTES} SELECT key AS row_id, forest, tree_count, votes, prediction FROM scores
"""

SCORED_CSV_RECORDS = f"""
WITH {CSV_CTES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM csv_records WHERE {USABLE_PREDICATE}),
placed AS (SELECT row_no, cluster_id FROM ({cluster_assignment_sql("numbered")})),
predicted AS (
    WITH {forest_ctes("numbered", "row_no")}
    SELECT key AS row_no, min(prediction) FILTER (forest = 'injury') AS injured,
        min(prediction) FILTER (forest = 'gender') AS female
    FROM scores GROUP BY key
)
SELECT file_id, race, gender, vehicle_type, make, model, personal_injury, cluster_id,
    injured AS injury_prediction,
    CASE female WHEN 1 THEN 'Female' WHEN 0 THEN 'Male' END AS gender_prediction
FROM numbered LEFT JOIN placed USING (row_no) LEFT JOIN predicted USING (row_no)
"""

SUCCESS_RATES = f"""
WITH {_SCORED_STOPS_CTES}
SELECT forest, count(key) AS row_count,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
    100 * avg((prediction = label)::INT) AS success_rate,
    100 * greatest(avg(label), 1 - avg(label)) AS majority_rate
FROM forests LEFT JOIN scores USING (forest) WHERE forest IN ('injury', 'gender') GROUP BY forest
"""

ERRORS_BY_GROUP = f"""
WITH {_SCORED_STOPS_CTES}
SELECT race, gender, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
    100 * avg((prediction = label)::INT) AS success_rate,
    100 * avg(1 - prediction) FILTER (label = 1) AS miss_rate,
    100 * avg(prediction) FILTER (label = 0) AS false_alarm_rate
FROM scores JOIN ({usable_codes_sql("stops")}) ON key = raw.row_id
WHERE forest = 'injury' GROUP BY race, gender
"""

VOTE_THRESHOLDS = f"""
WITH {_SCORED_STOPS_CTES},
thresholds AS (SELECT forest, unnest(range(1, tree_count + 1))::INT AS min_votes FROM forests)
SELECT forest, min_votes, count(*) FILTER (votes >= min_votes) AS flagged,
    count(*) FILTER (votes >= min_votes AND label = 1) AS hits,
    hits / nullif(flagged, 0) AS "precision",
    hits / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM thresholds LEFT JOIN scores USING (forest)
WHERE forest IN ('injury', 'gender') GROUP BY forest, min_votes
"""

LEAF_RULES = f"""
WITH {_SCORED_STOPS_CTES},
paths AS (
    SELECT forest, tree_no, node_no,
        []::STRUCT(feature TEXT, comparison TEXT, threshold DOUBLE)[] AS conditions
    FROM nodes WHERE node_no = 1
    UNION ALL
    SELECT forest, tree_no, 2 * node_no + unnest([0, 1]),
        list_append(conditions,
            {{'feature': feature, 'comparison': unnest(['<=', '>']), 'threshold': threshold}})
    FROM paths JOIN nodes USING (forest, tree_no, node_no) WHERE NOT is_leaf
)
SELECT forest, tree_no, node_no, conditions, nodes.vote, count(key) AS row_count,
    count(*) FILTER (label = nodes.vote) AS correct
FROM paths JOIN nodes USING (forest, tree_no, node_no)
    LEFT JOIN visits USING (forest, tree_no, node_no)
WHERE nodes.is_leaf AND forest IN ('injury', 'gender') GROUP BY ALL
"""

FEATURE_IMPORTANCE = f"""
WITH {_SCORED_STOPS_CTES},
impurities AS (
    SELECT forest, tree_no, node_no, feature, is_leaf,
        2 * sum(label) * sum(1 - label) / count(*) AS impurity
    FROM visits WHERE label IS NOT NULL GROUP BY ALL
),
splits AS (
    SELECT forest, feature, impurity - (
        SELECT sum(impurity) FROM impurities AS child
        WHERE (child.forest, child.tree_no, child.node_no // 2)
            = (node.forest, node.tree_no, node.node_no)
    ) AS gain
    FROM impurities AS node WHERE NOT is_leaf
)
SELECT forest, feature, count(*) AS split_count, sum(gain) AS gain,
    sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY forest), 0) AS importance
FROM splits GROUP BY forest, feature
"""
