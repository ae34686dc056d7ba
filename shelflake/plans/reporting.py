"""Logging and reporting of rejected files."""

import logging

from pyspark.sql import DataFrame

from shelflake.sources.tables import materialize_table

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 5


def build_file_name_rejections(
    deliveries: DataFrame, reason: str = "bad_name"
) -> DataFrame:
    """Build rejection records for invalid file names, using the same schema as header rejections."""
    return deliveries.selectExpr(
        "upload_id", "file_name", "string(NULL) AS header", f"'{reason}' AS reason"
    )


def log_rejections(rejections: DataFrame, table: str) -> None:
    """If there are rejections, log a warning with a few examples and refer to ``table`` for the full list."""
    if examples := rejections.limit(_MAX_LOGGED_EXAMPLES).collect():
        log.warning(
            "Files were rejected, see %s. For example: %s",
            table,
            [row.asDict() for row in examples],
        )


def report_rejections(rejections: DataFrame, table: str) -> None:
    """Overwrite ``table`` with this run's rejections, and log a warning if there are any."""
    log_rejections(materialize_table(rejections.hint("rebalance"), table), table)
