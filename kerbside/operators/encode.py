"""Record encoding and validation. A record is usable if every codebook field can be encoded."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from kerbside.errors import UnreadableValueError
from kerbside.functions.encoders import Codebook, unreadable_reason
from kerbside.presets import CODEBOOK


def _filter_fallible_encoders(codebook: Codebook) -> Codebook:
    return {field: encoder for field, encoder in codebook.items() if encoder.can_fail}


def is_usable(codebook: Codebook = CODEBOOK) -> Column:
    """Return a predicate that is true if a raw record can be encoded."""
    checks = (
        encoder.readable(field)
        for field, encoder in _filter_fallible_encoders(codebook).items()
    )
    return reduce(operator.and_, checks, lit(True))


def unusable_reason(codebook: Codebook = CODEBOOK) -> Column:
    """Each unreadable field of a record with its reason, as in ``year: not_a_number``."""
    reasons = (
        when(
            ~encoder.readable(field),
            concat(lit(f"{field}: "), unreadable_reason(field)),
        )
        for field, encoder in _filter_fallible_encoders(codebook).items()
    )
    return concat_ws(", ", *reasons)


def encode(
    df: DataFrame, keep: Sequence[str | Column] = (), codebook: Codebook = CODEBOOK
) -> DataFrame:
    """The ``keep`` columns and the codes of every record; an unreadable field is null."""
    encoded_cols = (
        encoder.code(field).alias(field) for field, encoder in codebook.items()
    )
    return df.select(*keep, *encoded_cols)


def code_columns(codebook: Codebook = CODEBOOK) -> list[Column]:
    """Return the encoded columns for usable records, aliased to their field names."""
    return [encoder.value(field).alias(field) for field, encoder in codebook.items()]


def encode_usable_records(
    df: DataFrame, keep: Sequence[str | Column] = (), codebook: Codebook = CODEBOOK
) -> DataFrame:
    """Filter to usable records and encode them, passing through the ``keep`` columns."""
    return df.where(is_usable(codebook)).select(*keep, *code_columns(codebook))


def encode_with_usable_flag(
    df: DataFrame, keep: Sequence[str | Column] = (), codebook: Codebook = CODEBOOK
) -> DataFrame:
    """Like ``encode_usable_records``, but add a ``usable`` flag instead of filtering.

    Encoded values are only valid where ``usable`` is true.
    """
    return df.select(
        *keep, is_usable(codebook).alias("usable"), *code_columns(codebook)
    )


def _failure_columns(codebook: Codebook) -> list[Column]:
    """Build a ``(field, value, reason)`` struct for each field that can fail, null on success."""
    return [
        when(
            ~encoder.readable(field),
            struct(
                lit(field).alias("field"),
                col(field).alias("value"),
                unreadable_reason(field).alias("reason"),
            ),
        )
        for field, encoder in _filter_fallible_encoders(codebook).items()
    ]


def first_failure(codebook: Codebook = CODEBOOK) -> Column:
    """A record's first unreadable field as ``(field, value, reason)``; null if it is usable."""
    return coalesce(*_failure_columns(codebook))


def find_failures(
    df: DataFrame, keep: Sequence[str], codebook: Codebook = CODEBOOK
) -> DataFrame:
    """One row ``(*keep, field, value, reason)`` for each unreadable field of each record."""
    return (
        df.where(~is_usable(codebook))
        .select(*keep, inline(array(*_failure_columns(codebook))))
        .where(col("reason").isNotNull())
    )


def raise_on_failures(failures_df: DataFrame) -> None:
    """Enforce strict mode by raising ``UnreadableValueError`` for the first failure, if any."""
    if failure := failures_df.first():
        raise UnreadableValueError(f"a strict run can't read {failure.asDict()}")
