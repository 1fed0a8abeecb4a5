"""Encoders that map a string column to an integer code.

Null is treated as the empty string. Matching is case-sensitive, whitespace is not trimmed, and
digits must be ASCII. Each value is recognized, defaulted or unparseable; only unparseable values
have no code.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, lit, when

from kerbside.functions.sql_text import identifier, string_literal

UNKNOWN = -1


def _text_sql(field: str) -> str:
    return f"coalesce({identifier(field)}, '')"


def text_or_empty(field: str) -> Column:
    """Return the field with nulls replaced by the empty string."""
    return expr(_text_sql(field))


class Encoder(ABC):
    """Base class for single-field encoders."""

    can_fail = True

    @abstractmethod
    def readable(self, field: str) -> Column:
        """Return whether the value can be encoded. The result is never null."""

    @abstractmethod
    def value(self, field: str) -> Column:
        """Return a non-null code. The result is arbitrary for unparseable values."""

    def code(self, field: str) -> Column:
        """Return the code, or null if the value is unparseable."""
        if not self.can_fail:
            return self.value(field)
        return when(self.readable(field), self.value(field))

    def defaulted(self, field: str) -> Column:
        """Return whether a parseable value fell back to the default code."""
        return self.value(field) == UNKNOWN


@dataclass(frozen=True)
class LookupEncoder(Encoder):
    """Encode values using a fixed mapping. Unmapped values become ``UNKNOWN``."""

    codes: Mapping[str, int]

    can_fail = False

    def readable(self, field: str) -> Column:
        return lit(True)

    def value(self, field: str) -> Column:
        when_clauses = " ".join(
            f"WHEN {string_literal(text)} THEN {code}"
            for text, code in self.codes.items()
        )
        return expr(f"CASE {_text_sql(field)} {when_clauses} ELSE {UNKNOWN} END")


@dataclass(frozen=True)
class DayPartEncoder(Encoder):
    """Bucket a time string by part of day, reading the hour from its first two characters.

    ``parts`` maps hour ranges to codes. Hours outside those ranges become ``UNKNOWN``.
    """

    parts: Mapping[range, int]

    def readable(self, field: str) -> Column:
        return text_or_empty(field).rlike("^[-+0-9][0-9]")

    def value(self, field: str) -> Column:
        code_by_hour = {
            hour: code for hours, code in self.parts.items() for hour in hours
        }
        codes_sql = ", ".join(
            str(code_by_hour.get(hour, UNKNOWN))
            for hour in range(max(code_by_hour) + 1)
        )
        hour_sql = f"try_cast(left({identifier(field)}, 2) AS int)"
        return expr(f"coalesce(get(array({codes_sql}), {hour_sql}), {UNKNOWN})")


@dataclass(frozen=True)
class LeadingCodeEncoder(Encoder):
    """Extract the two-digit code prefix from a value such as ``05 - Pickup``.

    Values without a code prefix become ``UNKNOWN``; truncated codes are unparseable.
    """

    highest_first_digit: int

    def readable(self, field: str) -> Column:
        digit_range = f"0-{self.highest_first_digit}"
        return text_or_empty(field).rlike(
            f"(?s)^(?:[{digit_range}][0-9]|[^{digit_range}].)"
        )

    def value(self, field: str) -> Column:
        field_sql = identifier(field)
        has_code = f"left({field_sql}, 1) BETWEEN '0' AND '{self.highest_first_digit}'"
        return expr(
            f"coalesce(CASE WHEN {has_code} THEN try_cast(left({field_sql}, 2) AS int) END, {UNKNOWN})"
        )


@dataclass(frozen=True)
class YearRangeEncoder(Encoder):
    """Parse a four-digit year from ``first`` to ``last`` inclusive, defaulting to ``fill``.

    Four-character values that start with 1 or 2 but contain a non-digit, such as ``20O4``, are
    unparseable.
    """

    first: int
    last: int
    fill: int

    def readable(self, field: str) -> Column:
        return ~text_or_empty(field).rlike(r"(?s)^[12](?![0-9]{3}).{3}\z")

    def value(self, field: str) -> Column:
        year_sql = f"CASE WHEN {self._in_range(field)} THEN try_cast({identifier(field)} AS int) END"
        return expr(f"coalesce({year_sql}, {self.fill})")

    def defaulted(self, field: str) -> Column:
        return ~expr(self._in_range(field))

    def _in_range(self, field: str) -> str:
        field_sql = _text_sql(field)
        return f"length({field_sql}) = 4 AND {field_sql} BETWEEN '{self.first}' AND '{self.last}'"


type Codebook = Mapping[str, Encoder]


def unreadable_reason(field: str) -> Column:
    """Return the failure reason for an unparseable value: ``too_short`` or ``not_a_number``."""
    return when(length(text_or_empty(field)) < 2, "too_short").otherwise("not_a_number")


def is_state_code(field: str) -> Column:
    """Return whether the value is two characters long. The characters are not validated."""
    return length(field) == 2


def out_of_state(field: str, home_state: str) -> Column:
    """Return 0 for the home state, 1 for any other state code, and ``UNKNOWN`` otherwise."""
    return (
        when(col(field) == home_state, 0)
        .when(is_state_code(field), 1)
        .otherwise(UNKNOWN)
    )
