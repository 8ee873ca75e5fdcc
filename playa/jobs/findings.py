"""Helpers for reporting input that a job skipped."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playa.tables import Table

logger = logging.getLogger(__name__)


def report(findings_df: DataFrame, description: str, table: Table) -> int:
    """Overwrite the previous run's findings with ``findings_df``, then log and return the row count."""
    observation = Observation()
    table.replace(findings_df.observe(observation, F.count("*").alias("rows")))
    return log_findings(observation.get["rows"], description, table)


def log_findings(count: int, description: str, table: Table) -> int:
    """Log a warning that points to ``table`` if there are any findings, and return ``count``."""
    if count:
        logger.warning("%s: %d, see %s", description, count, table.name)
    return count
