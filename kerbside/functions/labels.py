"""Column expressions for classification labels and metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when

from kerbside.presets import ClassificationTask


def binary_label(task: ClassificationTask) -> Column:
    """Return 1.0 if the encoded target is the positive class, else 0.0 (including unknowns)."""
    return (col(task.target) == task.positive_code).cast("double")


def class_name(task: ClassificationTask, label: Column) -> Column:
    """Map a label or prediction to its class name, or return it as is if the task has none."""
    if task.class_names is None:
        return label
    return get(lit(list(task.class_names)), label.cast("int"))


def sum_row_count() -> Column:
    """Sum ``row_count``, returning 0 if there are no rows."""
    return coalesce(F.sum("row_count"), lit(0))


def sum_row_count_if(condition: Column) -> Column:
    """Sum ``row_count`` over rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col("row_count"))), lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(100.0 * numerator, denominator)
