"""Deterministic sampling based on a hash of the row key and a seed.

Unlike ``rand()`` and ``randomSplit``, results are independent of partitioning and stable across
task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    cos,
    exp,
    floor,
    lit,
    log1p,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_DOUBLE_BITS = 53

# Above this mean, Poisson quantiles use the Cornish-Fisher expansion instead of summing the PMF.
_MAX_SUMMED_MEAN = 200


def uniform_draw(key: str | Column, seed: int) -> Column:
    """Return a uniform sample in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def held_out(key: str, test_fraction: float, seed: int) -> Column:
    """Flag each row for the test set with probability ``test_fraction``."""
    return uniform_draw(key, seed) < test_fraction


def fold_number(key: str, num_folds: int, seed: int) -> Column:
    """Assign each row uniformly to one of ``num_folds`` zero-based cross-validation folds."""
    return floor(uniform_draw(key, seed) * num_folds).cast("int")


def poisson_draw(mean: Column, key: Column, seed: int) -> Column:
    """Return a Poisson sample with the given mean, as a double."""
    uniform_sample = uniform_draw(key, seed)

    def inverse_cdf_step(acc: Column, k: Column) -> Column:
        pmf = acc[0]
        residual = acc[1] - acc[0]
        quantile = acc[2]
        return array(
            pmf * mean / k, residual, quantile + (residual >= 0).cast("double")
        )

    k_values = sequence(lit(1), ceil(mean + 7 * sqrt(mean) + 5))
    inverse_cdf_sample = aggregate(
        k_values, array(exp(-mean), uniform_sample, lit(0.0)), inverse_cdf_step
    )[2]
    z = sqrt(-2 * log1p(-uniform_sample)) * cos(2 * math.pi * uniform_draw(key, ~seed))
    cornish_fisher_sample = F.round(mean + sqrt(mean) * z + (z * z - 1) / 6)
    return when(mean <= _MAX_SUMMED_MEAN, inverse_cdf_sample).otherwise(
        cornish_fisher_sample
    )
