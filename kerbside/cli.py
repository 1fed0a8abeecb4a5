"""Command-line interface. See ``python -m kerbside --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import KerbsideError
from kerbside.functions.parsing import EXPORT, QUOTED_CSV, ExportLayout, Layout
from kerbside.jobs.analysis import analyze_files
from kerbside.jobs.classification import classify_files
from kerbside.jobs.clustering import cluster_files, cluster_members, report_loaded
from kerbside.jobs.indexing import index_loaded
from kerbside.jobs.loading import check_loaded, load_files
from kerbside.jobs.scoring import score_files
from kerbside.operators.forest_training import ForestSettings
from kerbside.operators.ingest import mark_file_headers
from kerbside.operators.kmeans import KMeansSettings
from kerbside.operators.line_audit import audit_files
from kerbside.plans.catalog import all_queries
from kerbside.plans.stored_models import load_stored_centers, load_stored_forests
from kerbside.presets import SEED, TASKS
from kerbside.session import start_session
from kerbside.sources.store import Store
from kerbside.sources.tables import create_local_dataframe
from kerbside.sources.text_files import read_lines
from kerbside.streaming.files import ingest_arrivals
from kerbside.streaming.runner import watch_files

_TASKS = {task.name: task for task in TASKS}
_QUERIES = all_queries()


def _build_layout(options: argparse.Namespace) -> Layout:
    if options.format == "csv":
        return QUOTED_CSV
    return ExportLayout(
        delimiter=options.delimiter, suffix_length=options.suffix_length
    )


def _list_tables(store: Store) -> DataFrame:
    rows = (
        (
            table,
            store.measured(table).rows,
            [segment.folder for segment in store.segments(table)],
        )
        for table in store.tables
    )
    return create_local_dataframe(
        store.spark, rows, "table string, row_count bigint, folders array<string>"
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count each file's headers, records, rejects, unusable records and repeats."""
    store = Store(spark, options.output)
    lines_df = mark_file_headers(read_lines(spark.read, options.input), "line_text")
    return store.write(
        "file_audit", audit_files(lines_df, "source_file", _build_layout(options))
    ).frame


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load files into the record table, setting malformed lines aside."""
    store = Store(spark, options.output)
    load_files(store, options.input, _build_layout(options), options.strict)
    return _list_tables(store)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the files that have landed since the last run to the record table."""
    store = Store(spark, options.output)
    ingest_arrivals(store, watch_files(spark, options.input), _build_layout(options))
    if options.strict:
        check_loaded(store)
    return _list_tables(store)


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load files, fit the dictionaries, and give every record its indices."""
    store = Store(spark, options.output)
    load_files(store, options.input, _build_layout(options), options.strict)
    index_loaded(store)
    return _list_tables(store)


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load files, fit the dictionaries and k-means, and print the cluster centers."""
    store = Store(spark, options.output)
    settings = KMeansSettings(
        options.clusters, options.max_iterations, seed=options.seed
    )
    centers_df = cluster_files(
        store, options.input, _build_layout(options), settings, options.strict
    )
    if options.report:
        report_loaded(store, settings)
    return centers_df


def _classify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load files, train a random forest, and print its success rate on held-out records."""
    store = Store(spark, options.output)
    settings = ForestSettings(options.trees, options.max_depth, seed=options.seed)
    task = _TASKS[options.task]
    return classify_files(
        store, options.input, task, _build_layout(options), settings, options.strict
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load files, and give every record its stored cluster and the stored forests' predictions."""
    store = Store(spark, options.output)
    models = load_stored_centers(spark, options.models), load_stored_forests(
        spark, options.models
    )
    return score_files(
        store, options.input, *models, _build_layout(options), options.strict
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run every stage: records, dictionaries, clusters, their report and both classifiers."""
    store = Store(spark, options.output)
    return analyze_files(store, options.input, _build_layout(options), options.strict)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print the first rows of a stored table, or list the tables."""
    store = Store(spark, options.output)
    return (store.read(options.table) if options.table else _list_tables(store)).where(
        options.where
    )


def _members(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print the stored report rows of one cluster."""
    return cluster_members(Store(spark, options.output), options.cluster)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables, and print its first rows."""
    query = _QUERIES[options.name]
    if options.output is None:
        return query(spark, options.tables)
    if "output" in inspect.signature(query).parameters:
        return query(spark, options.tables, options.output)
    store = Store(spark, options.output, options.tables)
    return store.write(options.name, query(spark, options.tables)).frame


def _format_query_list() -> str:
    summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in _QUERIES.items()
    )
    return "\n".join(["queries:", *summaries])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside",
        description="Analyse files of road stops. Repeat a stopped command to resume it.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_file_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        if handler is not _audit:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="stop at a short line or an unreadable field",
            )
        subparser.add_argument("input", help="folder of delivered files, or one file")
        subparser.add_argument("output", help="folder of the stored outputs")
        subparser.add_argument("--format", choices=["export", "csv"], default="export")
        subparser.add_argument(
            "--delimiter", default=EXPORT.delimiter, help="of export files"
        )
        subparser.add_argument(
            "--suffix-length",
            type=int,
            default=EXPORT.suffix_length,
            help="of export lines",
        )
        return subparser

    add_file_command("audit", _audit)
    add_file_command("load", _load)
    add_file_command("watch", _watch)
    add_file_command("index", _index)

    cluster_parser = add_file_command("cluster", _cluster)
    cluster_parser.add_argument("--clusters", type=int, default=KMeansSettings.k)
    cluster_parser.add_argument(
        "--max-iterations", type=int, default=KMeansSettings.max_iterations
    )
    cluster_parser.add_argument("--seed", type=int, default=SEED)
    cluster_parser.add_argument(
        "--report", action="store_true", help="store each record's cluster too"
    )

    classify_parser = add_file_command("classify", _classify)
    classify_parser.add_argument("--task", choices=list(_TASKS), required=True)
    classify_parser.add_argument("--trees", type=int, default=ForestSettings.tree_count)
    classify_parser.add_argument(
        "--max-depth", type=int, default=ForestSettings.max_depth
    )
    classify_parser.add_argument("--seed", type=int, default=SEED)

    score_parser = add_file_command("score", _score)
    score_parser.add_argument(
        "--models", required=True, help="folder of given_centers and forest_nodes"
    )

    add_file_command("analyze", _analyze)

    query_parser = add_command(
        "query",
        _query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=list(_QUERIES), metavar="name", help="one of those below"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="folder in which to store the query's outputs"
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("output", help="folder of the stored outputs")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--where", default="true", help="an SQL condition on the rows"
    )

    members_parser = add_command("members", _members)
    members_parser.add_argument("output", help="folder of the stored outputs")
    members_parser.add_argument("--cluster", type=int, default=1)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    try:
        options.run(spark, options).show(options.rows, truncate=False)
    except KerbsideError as error:
        sys.exit(f"kerbside: {error}")
