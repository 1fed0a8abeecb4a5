"""Expressions for splitting input lines into fields and parsing dates."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    element_at,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    substring,
    when,
)

from kerbside.schema import FILE_FIELDS, RECORD_FIELDS

# A quoted or unquoted CSV field. Possessive quantifiers keep matching linear and avoid stack
# overflows.
_CSV_FIELD = '(?:"((?:[^"]++|"")*+)"|([^",]*+))'


@dataclass(frozen=True, kw_only=True)
class Layout(ABC):
    """A line format with positional ``fields``, of which the last ``optional`` may be missing.

    ``kept`` lists the fields included in the output record.
    """

    fields: tuple[str, ...] = FILE_FIELDS
    optional: int = 1
    kept: tuple[str, ...] = RECORD_FIELDS

    unsplittable_reason: ClassVar[str]

    @abstractmethod
    def split(self, line: Column) -> Column:
        """Split a line into an array whose first ``field_count`` elements are its fields."""

    @abstractmethod
    def field_count(self, line: Column, fields: Column) -> Column:
        """Count the fields produced by ``split``, or return null if the line is malformed."""

    def reject_reason(self, field_count: Column) -> Column:
        """Return the rejection reason for a field count, or null if the count is valid."""
        return (
            when(field_count.isNull(), self.unsplittable_reason)
            .when(field_count < len(self.fields) - self.optional, "too_few_fields")
            .when(field_count > len(self.fields), "too_many_fields")
        )


@dataclass(frozen=True, kw_only=True)
class ExportLayout(Layout):
    """Unquoted fields followed by a fixed-length suffix. Trailing empty fields are ignored."""

    delimiter: str = ";"
    suffix_length: int = 4

    unsplittable_reason = "too_short"

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1:
            raise ValueError(
                f"the delimiter must be one character, not {self.delimiter!r}"
            )

    def split(self, line: Column) -> Column:
        body = left(line, length(line) - self.suffix_length)
        return F.split(rtrim(body, lit(self.delimiter)), re.escape(self.delimiter))

    def field_count(self, line: Column, fields: Column) -> Column:
        has_fields = element_at(fields, -1) != ""
        has_suffix = length(line) >= self.suffix_length
        return when(has_fields, array_size(fields)).when(has_suffix, 0)


@dataclass(frozen=True, kw_only=True)
class QuotedCsvLayout(Layout):
    """Comma-separated fields, either unquoted or fully double-quoted with inner quotes doubled.

    Unlike Spark's permissive CSV parser, this rejects lines with stray or unclosed quotes.
    """

    unsplittable_reason = "malformed_quotes"

    def split(self, line: Column) -> Column:
        # Lines never contain a newline, so it can safely replace each field-terminating comma.
        newline_delimited = regexp_replace(
            concat(line, lit(",")), rf"\G{_CSV_FIELD},", "$1$2\n"
        )
        return F.split(replace(newline_delimited, lit('""'), lit('"')), "\n")

    def field_count(self, line: Column, fields: Column) -> Column:
        # Splitting stops at the first malformed field, leaving the remainder as the last element.
        return when(element_at(fields, -1) == "", array_size(fields) - 1)


EXPORT = ExportLayout()
QUOTED_CSV = QuotedCsvLayout()


def us_date(field: str) -> Column:
    """Parse a strict ``MM/DD/YYYY`` date. Invalid dates, including year 0000, become null."""
    is_well_formed = col(field).rlike(r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z")
    year, month, day = (substring(field, *span) for span in ((7, 4), (1, 2), (4, 2)))
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))
