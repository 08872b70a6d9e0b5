"""Reporting of model evaluation metrics on holdout data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from rentframe.sources.database import Database

log = logging.getLogger(__name__)


def report_metrics(db: Database, table: str, metrics_df: DataFrame) -> None:
    """Save a single row of metrics as a table and log it."""
    log.info("%s: %s", table, db.store(table, metrics_df).first().asDict())
