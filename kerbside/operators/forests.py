"""Convert forests to and from node tables, and score encoded records."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from kerbside.functions.trees import Forest, Node, majority_vote, count_votes
from kerbside.presets import CODEBOOK, ClassificationTask
from kerbside.schema import TABLE_SCHEMAS
from kerbside.sources.tables import collect_model, create_local_dataframe


def _build_tree(
    rows: Mapping[int, Row], node_no: int, features: Collection[str]
) -> Node:
    row = rows[node_no]
    child_numbers = (2 * node_no, 2 * node_no + 1)
    has_valid_split = row.feature in features and row.threshold is not None
    if not has_valid_split or any(child not in rows for child in child_numbers):
        return Node(node_no, row.vote)
    children = tuple(_build_tree(rows, child, features) for child in child_numbers)
    return Node(node_no, row.vote, row.feature, row.threshold, children)


def read_forests(
    nodes_df: DataFrame, features: Collection[str] = CODEBOOK
) -> list[Forest]:
    """Deserialize forests from a node table.

    A node with an invalid split or a missing child is treated as a leaf. Trees without a root
    and forests without trees are skipped.
    """
    rows_by_tree = defaultdict(dict)
    for row in collect_model(nodes_df, what="forest nodes"):
        rows_by_tree[row.forest, row.tree_no][row.node_no] = row
    trees_by_forest = defaultdict(dict)
    for (name, tree_no), tree_rows in sorted(rows_by_tree.items()):
        if 1 in tree_rows:
            trees_by_forest[name][tree_no] = _build_tree(tree_rows, 1, features)
    return [Forest(name, roots) for name, roots in trees_by_forest.items()]


def build_node_table(spark: SparkSession, forests: Iterable[Forest]) -> DataFrame:
    """Serialize forests to a node table that ``read_forests`` can load."""
    rows = (
        (forest.name, tree_no, node.number, node.feature, node.threshold, node.vote)
        for forest in forests
        for tree_no, root in forest.trees.items()
        for node, _ in root.walk()
    )
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["forest_nodes"])


def match_forests_to_tasks(
    forests: Iterable[Forest], tasks: Iterable[ClassificationTask]
) -> dict[ClassificationTask, Forest]:
    """Map each task to the forest with the same name, skipping unmatched tasks."""
    forests_by_name = {forest.name: forest for forest in forests}
    return {
        task: forests_by_name[task.name]
        for task in tasks
        if task.name in forests_by_name
    }


def score(
    encoded_df: DataFrame, forests: Iterable[Forest], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep_cols, forest, tree_count, votes, prediction)`` for each record and forest."""
    results = array(
        *(
            struct(lit(forest.name), lit(len(forest.trees)), count_votes(forest))
            for forest in forests
        )
    ).cast("array<struct<forest: string, tree_count: int, votes: int>>")
    return encoded_df.select(*keep_cols, inline(results)).withColumn(
        "prediction", majority_vote(col("votes"), col("tree_count"))
    )


def _format_rule_lines(node: Node, class_names: Sequence[str]) -> Iterator[str]:
    indent = "  " * node.depth
    if not node.children:
        yield f"{indent}predict {class_names[node.vote]}"
        return
    left, right = node.children
    yield f"{indent}if {node.feature} <= {node.threshold}:"
    yield from _format_rule_lines(left, class_names)
    yield f"{indent}else ({node.feature} > {node.threshold}):"
    yield from _format_rule_lines(right, class_names)


def describe_forests(
    spark: SparkSession, forests: Mapping[ClassificationTask, Forest]
) -> DataFrame:
    """Return one row per tree with its depth, node count and ``rules`` as indented text."""
    rows = []
    for task, forest in forests.items():
        class_names = task.class_names or (f"no {task.name}", task.name)
        for tree_no, root in forest.trees.items():
            depths = [node.depth for node, _ in root.walk()]
            rules = "\n".join(_format_rule_lines(root, class_names))
            rows.append((forest.name, tree_no, max(depths), len(depths), rules))
    schema = "forest string, tree_no bigint, depth int, node_count int, rules string"
    return create_local_dataframe(spark, rows, schema)
