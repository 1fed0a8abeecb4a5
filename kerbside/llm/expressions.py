"""Column expressions for words and shingles. Each runs in time linear in the text length."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    concat_ws,
    encode,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"

# UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning the preceding text.
CHARACTER_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would redo it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def projection_barrier(**named_exprs: Column) -> Column:
    """Emit columns through a generator so Spark won't inline them into downstream expressions.

    Downstream expressions can then use codegen, even if these need lambdas, which are interpreted.
    """
    return inline(
        array(struct(*(expr.alias(name) for name, expr in named_exprs.items())))
    )


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    # Splitting on a literal space is several times faster than splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # Trimming scans the whole text, so skip it when neither end has whitespace.
    suffix_checks = (text.endswith(char) for char in WHITE_SPACE)
    needs_trim = reduce(operator.or_, suffix_checks, text < "!")
    return when(needs_trim, btrim(text, lit(WHITE_SPACE))).otherwise(text)


def word_windows(word_array: Column, size: int) -> Column:
    """Return all n-grams of ``size`` words, in order, as space-separated strings."""

    def build_ngrams(bound_words: Column) -> Column:
        start_words = F.slice(
            bound_words, 1, greatest(F.size(bound_words) - size + 1, lit(0))
        )
        return transform(
            start_words, lambda _, i: concat_ws(" ", F.slice(bound_words, i + 1, size))
        )

    return let(word_array, build_ngrams)


def word_shingles(word_array: Column, size: int) -> Column:
    """Return ``size``-word shingles, including duplicates. A shorter text yields one shingle."""
    return let(
        word_array,
        lambda bound_words: when(
            F.size(bound_words).between(1, size), array(concat_ws(" ", bound_words))
        ).otherwise(word_windows(bound_words, size)),
    )


def character_shingles(text: Column, size: int) -> Column:
    """Return a 64-bit hash per shingle of ``size`` code points. A shorter text is one shingle."""
    shingle_bytes = CHARACTER_BYTES * size

    def hash_shingles(utf32_text: Column) -> Column:
        last_start = greatest(length(utf32_text) - shingle_bytes + 1, lit(1))
        starts = sequence(lit(1), last_start, lit(CHARACTER_BYTES))
        return transform(
            starts,
            lambda start: xxhash64(substring(utf32_text, start, lit(shingle_bytes))),
        )

    return let(encode(text, "UTF-32"), hash_shingles)
