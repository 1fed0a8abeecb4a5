"""Persist encoded records and quarantine those that can't be encoded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from kerbside.functions.sampling import held_out
from kerbside.operators.encode import encode_with_usable_flag, unusable_reason
from kerbside.operators.ingest import with_line_numbers
from kerbside.presets import CODEBOOK, HOLDOUT_FRACTION, REPORT_FIELDS, SEED
from kerbside.sources.store import Commit, Store


def report_text_struct(shown: Sequence[str] = REPORT_FIELDS) -> Column:
    """Pack the report fields into a ``report`` struct to preserve their text through encoding."""
    return struct(*shown).alias("report")


def _is_held_out(seed: int) -> Column:
    return held_out("line_key", HOLDOUT_FRACTION, seed)


def store_features(
    store: Store,
    records_df: DataFrame,
    passthrough_cols: list[Column],
    feature_exprs: Mapping[str, Column],
    split_seed: int | None = None,
) -> None:
    """Stage: split records into ``features`` and ``unusable_records`` in one pass.

    Usable records are written with ``passthrough_cols``, evaluated before encoding, and
    ``feature_exprs``, evaluated after it. Unusable records keep all their columns in the
    ``record`` struct, along with a ``reason``.

    If ``split_seed`` is set, each side of the train/test split is written to separate files. They
    can be read together as ``features``, or separately as ``training`` and ``held_out``.
    """
    feature_tables, target_table = ["features"], lit("features")
    if split_seed is not None:
        feature_tables = ["training", "held_out"]
        target_table = when(_is_held_out(split_seed), "held_out").otherwise("training")

    def encode_and_write(commit: Commit) -> None:
        quarantine_cols = [
            unusable_reason().alias("reason"),
            struct("*").alias("record"),
        ]
        commit.append_routed(
            encode_with_usable_flag(
                records_df, [*passthrough_cols, *quarantine_cols]
            ).withColumns(dict(feature_exprs)),
            when(col("usable"), target_table).otherwise("unusable_records"),
            {
                **dict.fromkeys(
                    feature_tables,
                    [*records_df.select(passthrough_cols).columns, *feature_exprs],
                ),
                "unusable_records": ["reason", "record"],
            },
        )
        commit.combine("features", feature_tables)
        commit.note("split_seed", split_seed)

    store.once(
        "encode",
        encode_and_write,
        records_df.select(passthrough_cols).schema.simpleString(),
        list(feature_exprs),
    )


def encode_loaded(
    store: Store, shown: Sequence[str] = REPORT_FIELDS, split_seed: int | None = None
) -> None:
    """Stage: encode the loaded ``records``, writing one column per encoded field.

    The long free-text fields aren't read; join to ``records`` on ``line_id`` to retrieve them.
    """
    lineage_cols = ["source_file", "line_no", "line_id", "line_key"]
    numbered_df = with_line_numbers(
        store.read("records"), store.measured("line_blocks")
    )
    records_df = numbered_df.select(*lineage_cols, *dict.fromkeys([*CODEBOOK, *shown]))
    feature_exprs = {field: col(field) for field in CODEBOOK}
    store_features(
        store,
        records_df,
        [*map(col, lineage_cols), report_text_struct(shown)],
        feature_exprs,
        split_seed,
    )


def split_features(store: Store, seed: int) -> tuple[DataFrame, DataFrame]:
    """Split the loaded records' ``features`` into training and test sets.

    If the split was persisted with the same seed, each set scans only its own rows.
    """
    if store.note("split_seed") == seed:
        return store.read("training"), store.read("held_out")
    encoded_df = store.read("features")
    is_test = _is_held_out(seed)
    return encoded_df.where(~is_test), encoded_df.where(is_test)


def store_split(
    store: Store,
    df: DataFrame,
    key_col: str,
    test_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> None:
    """Stage: write ``test_fraction`` of rows to ``test_set`` and the rest to ``training_set``."""
    target_table = when(held_out(key_col, test_fraction, seed), "test_set").otherwise(
        "training_set"
    )
    cols_by_table = {"training_set": df.columns, "test_set": df.columns}
    store.once(
        "split",
        lambda commit: commit.append_routed(df, target_table, cols_by_table),
        test_fraction,
        seed,
    )
