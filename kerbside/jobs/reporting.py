"""Log job summary metrics."""

import logging

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


def report(title: str, summary_df: DataFrame) -> None:
    """Log a summary table (one row per cluster, model or setting) at INFO level."""
    if _log.isEnabledFor(logging.INFO):
        for row in summary_df.collect():
            _log.info("%s: %s", title, row.asDict())
